SELECT town, flat_type, round(avg(resale_price)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_price
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_flat USING (flat_id)
GROUP BY town, flat_type
ORDER BY town NULLS FIRST, flat_type NULLS FIRST
