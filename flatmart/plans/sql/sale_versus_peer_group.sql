SELECT transaction_id, flat_id, town, flat_type, resale_price,
       count(resale_price) OVER peers AS peer_count,
       avg(resale_price) OVER peers AS mean_price,
       stddev_samp(resale_price) OVER peers AS std_price
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_flat USING (flat_id)
WHERE town IS NOT NULL AND flat_type IS NOT NULL
WINDOW peers AS (PARTITION BY town, flat_type)
