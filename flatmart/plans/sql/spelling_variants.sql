WITH counts AS (
    SELECT column_name, value, count(*) AS row_count
    FROM raw_resales
    UNPIVOT (value FOR column_name IN (town, street_name, flat_type, flat_model, storey_range))
    GROUP BY column_name, value
)
SELECT column_name, value, row_count,
       first_value(value) OVER spellings AS usual_value,
       first_value(row_count) OVER spellings AS usual_count
FROM counts
WINDOW spellings AS (PARTITION BY column_name, lower(trim(value, ' '))
                     ORDER BY row_count DESC, value)
QUALIFY row_number() OVER spellings > 1
