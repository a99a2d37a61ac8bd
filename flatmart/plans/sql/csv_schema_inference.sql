WITH records AS (
    SELECT file_name, line_no, line_text,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM resale_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
), cells AS (
    SELECT file_name, line_no, line_text, len(fields) AS width,
           generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field
    FROM records
), observed AS (
    SELECT file_name, width, position, count(*) AS value_count,
           bool_and(regexp_full_match(field, '-?[0-9]+')) AS whole,
           bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) AS plain,
           bool_and(try_cast(field AS INTEGER) IS NOT NULL) AS fits_32,
           bool_and(try_cast(field AS BIGINT) IS NOT NULL) AS fits_64
    FROM cells
    WHERE line_no > 1 AND field <> ''
    GROUP BY file_name, width, position
)
SELECT file_name, position, field AS column_name,
       CASE WHEN whole AND fits_32 THEN 'int' WHEN whole AND fits_64 THEN 'bigint'
            WHEN plain THEN 'double' ELSE 'string' END AS data_type,
       coalesce(value_count, 0) AS value_count
FROM cells
LEFT JOIN observed USING (file_name, width, position)
WHERE line_no = 1 AND line_text <> ''
