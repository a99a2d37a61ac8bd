WITH verdicts AS (
    SELECT file_name,
           line_text = 'month,town,flat_type,block,street_name,storey_range,floor_area_sqm,'
                       || 'flat_model,lease_commence_date,remaining_lease,resale_price' AS accepted
    FROM resale_csv_lines
    WHERE line_no = 1
), records AS (
    SELECT file_name, line_no, accepted,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_quoted,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM resale_csv_lines
    LEFT JOIN verdicts USING (file_name)
    WHERE line_no <> 1 OR NOT accepted
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN accepted IS NULL THEN 'file refused: no header'
                WHEN NOT accepted THEN 'file refused: unexpected header'
                WHEN line_no < 1 THEN 'line precedes the header'
                WHEN NOT well_quoted THEN 'malformed quoting'
                WHEN len(fields) <> 11 THEN len(fields) || ' fields instead of 11'
                WHEN NOT regexp_full_match(fields[7], '(-?[0-9]+(\.[0-9]+)?)?')
                    THEN 'unreadable floor_area_sqm'
                WHEN fields[9] <> '' AND (NOT regexp_full_match(fields[9], '-?[0-9]+')
                                          OR try_cast(fields[9] AS INTEGER) IS NULL)
                    THEN 'unreadable lease_commence_date'
                WHEN NOT regexp_full_match(fields[11], '(-?[0-9]+(\.[0-9]+)?)?')
                    THEN 'unreadable resale_price'
           END AS reason
    FROM records
)
SELECT file_name, reason, count(*) AS line_count, min(line_no) AS first_line_no
FROM judged
WHERE reason IS NOT NULL
GROUP BY file_name, reason
