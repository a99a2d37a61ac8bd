WITH spreads AS (
    SELECT CASE WHEN floor_area_sqm < 70 THEN '< 70 sqm'
                WHEN floor_area_sqm < 80 THEN '70-79 sqm'
                WHEN floor_area_sqm < 90 THEN '80-89 sqm'
                ELSE '>= 90 sqm' END AS area_group,
           town, max(resale_price) - min(resale_price) AS price_range
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    WHERE resale_price IS NOT NULL
    GROUP BY area_group, town
)
SELECT area_group, (row_number() OVER widest_first)::INTEGER AS rank, town, price_range
FROM spreads
WINDOW widest_first AS (PARTITION BY area_group ORDER BY price_range DESC, town NULLS FIRST)
QUALIFY rank <= 2
ORDER BY area_group, rank
