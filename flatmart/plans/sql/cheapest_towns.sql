SELECT town, round(avg(resale_price)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_price
FROM resale_fact
JOIN dim_location USING (location_id)
GROUP BY town
ORDER BY avg_price NULLS FIRST, town NULLS FIRST
LIMIT 10
