WITH texts AS (
    SELECT month, town, flat_type, block, street_name, storey_range, flat_model,
           lease_commence_date::VARCHAR AS lease_commence_date
    FROM (SELECT DISTINCT * FROM raw_resales)
)
SELECT column_name, value, count(*) AS row_count
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
ORDER BY column_name, row_count DESC, value NULLS FIRST
