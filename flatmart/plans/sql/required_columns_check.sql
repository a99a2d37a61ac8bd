WITH records AS (
    SELECT file_name, line_no, line_text,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM resale_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
), wanted AS (
    SELECT file_name, unnest([
        'month', 'town', 'flat_type', 'block', 'street_name', 'storey_range', 'floor_area_sqm',
        'flat_model', 'lease_commence_date', 'remaining_lease', 'resale_price'
    ]) AS missing_column
    FROM (SELECT DISTINCT file_name FROM resale_csv_lines)
)
SELECT * FROM wanted
EXCEPT
SELECT file_name, unnest(fields) FROM records WHERE line_no = 1
