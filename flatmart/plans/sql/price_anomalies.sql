WITH sales AS (
    SELECT transaction_id, town, flat_type, resale_price,
           avg(resale_price) OVER peers AS mean, stddev_samp(resale_price) OVER peers AS deviation
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    WHERE town IS NOT NULL AND flat_type IS NOT NULL
    WINDOW peers AS (PARTITION BY town, flat_type)
)
SELECT transaction_id, town, flat_type, resale_price,
       round(mean::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS mean_price,
       round(deviation::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS std_price,
       round(((resale_price - mean) / deviation)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS z_score
FROM sales
WHERE deviation > 0 AND resale_price > mean + 2.5 * deviation
ORDER BY z_score DESC, transaction_id, town, flat_type, resale_price
