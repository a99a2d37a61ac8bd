SELECT year, flat_type, count(*) AS transaction_count
FROM resale_fact
JOIN dim_time USING (time_id)
JOIN dim_flat USING (flat_id)
GROUP BY year, flat_type
QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, flat_type NULLS FIRST) = 1
ORDER BY year NULLS FIRST
