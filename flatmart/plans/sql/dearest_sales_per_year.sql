SELECT year, town, flat_type, floor_area_sqm, resale_price
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_flat USING (flat_id)
JOIN dim_time USING (time_id)
QUALIFY row_number() OVER (
    PARTITION BY year ORDER BY resale_price DESC NULLS LAST, transaction_id, flat_id
) <= 2
ORDER BY year NULLS FIRST, resale_price DESC NULLS LAST, transaction_id, flat_id
