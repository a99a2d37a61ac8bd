WITH sales AS (
    SELECT town, resale_price / nullif(floor_area_sqm, 0) AS unit_price,
           storey_range IN ('01 TO 03', '04 TO 06') AS is_low,
           storey_range IN ('07 TO 09', '10 TO 12', '13 TO 15') AS is_mid
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
), towns AS (
    SELECT town,
           avg(unit_price) FILTER (is_low) AS low,
           avg(unit_price) FILTER (is_mid) AS mid,
           avg(unit_price) FILTER (NOT is_low AND NOT is_mid) AS high
    FROM sales
    GROUP BY town
)
SELECT town,
       round(low::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS low_floor_sqm_price,
       round(mid::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS mid_floor_sqm_price,
       round(high::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS high_floor_sqm_price
FROM towns
ORDER BY town NULLS FIRST
