WITH norms AS (
    SELECT town, flat_type, avg(resale_price) AS mean_price, stddev_samp(resale_price) AS std_price
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    GROUP BY town, flat_type
    HAVING min(resale_price) < max(resale_price)
)
SELECT sales.*, mean_price, std_price, (resale_price - mean_price) / std_price AS z_score
FROM (SELECT DISTINCT * FROM raw_resales) AS sales
JOIN norms USING (town, flat_type)
WHERE resale_price > mean_price + 2.5 * std_price
