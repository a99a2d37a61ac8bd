WITH numbers AS (
    SELECT floor_area_sqm, lease_commence_date::DOUBLE AS lease_commence_date, resale_price
    FROM raw_resales
    UNION ALL
    SELECT NULL, NULL, NULL  -- keeps the columns of an empty table
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
