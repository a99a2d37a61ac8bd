WITH numbers AS (
    SELECT resale_price, floor_area_sqm, lease_commence_date::DOUBLE AS lease_commence_date
    FROM raw_resales
)
SELECT column_name, count(*) AS value_count, min(value) AS min_value,
       quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.5) AS median,
       quantile_disc(value, 0.75) AS q3, max(value) AS max_value
FROM numbers UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
