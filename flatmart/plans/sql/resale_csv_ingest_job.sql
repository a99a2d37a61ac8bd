WITH records AS (
    SELECT file_name, line_no, line_text,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM resale_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
), accepted AS (
    SELECT file_name
    FROM resale_csv_lines
    WHERE line_no = 1
      AND line_text = 'month,town,flat_type,block,street_name,storey_range,floor_area_sqm,'
                      || 'flat_model,lease_commence_date,remaining_lease,resale_price'
)
SELECT file_name, line_no,
       nullif(fields[1], '') AS month,
       nullif(fields[2], '') AS town,
       nullif(fields[3], '') AS flat_type,
       nullif(fields[4], '') AS block,
       nullif(fields[5], '') AS street_name,
       nullif(fields[6], '') AS storey_range,
       try_cast(fields[7] AS DOUBLE) AS floor_area_sqm,
       nullif(fields[8], '') AS flat_model,
       try_cast(fields[9] AS INTEGER) AS lease_commence_date,
       nullif(fields[10], '') AS remaining_lease,
       try_cast(fields[11] AS DOUBLE) AS resale_price
FROM records
JOIN accepted USING (file_name)
WHERE line_no > 1 AND len(fields) = 11
  AND regexp_full_match(fields[7], '(-?[0-9]+(\.[0-9]+)?)?')
  AND regexp_full_match(fields[11], '(-?[0-9]+(\.[0-9]+)?)?')
  AND (fields[9] = ''
       OR (regexp_full_match(fields[9], '-?[0-9]+') AND lease_commence_date IS NOT NULL))
