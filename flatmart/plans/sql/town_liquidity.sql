SELECT town, count(*) AS transaction_count
FROM resale_fact
JOIN dim_location USING (location_id)
GROUP BY town
ORDER BY transaction_count DESC, town NULLS FIRST
