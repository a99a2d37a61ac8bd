WITH towns AS (
    SELECT town, avg(resale_price / nullif(floor_area_sqm, 0)) AS unit_price
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    GROUP BY town
)
SELECT town, round(unit_price::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_price_per_sqm
FROM towns
ORDER BY avg_price_per_sqm DESC NULLS LAST, town NULLS FIRST
