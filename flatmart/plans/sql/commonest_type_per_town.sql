SELECT town, flat_type, count(*) AS flat_count
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_flat USING (flat_id)
GROUP BY town, flat_type
QUALIFY row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, flat_type NULLS FIRST) = 1
ORDER BY town NULLS FIRST
