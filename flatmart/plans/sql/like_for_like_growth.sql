WITH sales AS (
    SELECT town, flat_type, year, resale_price
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    JOIN dim_time USING (time_id)
    WHERE resale_price IS NOT NULL
), means AS (
    SELECT town, flat_type, year, avg(resale_price) AS mean_price
    FROM sales
    GROUP BY town, flat_type, year
)
SELECT sales.year, count(*) AS compared_sales,
       100 * (sum(resale_price) - sum(mean_price)) / nullif(sum(mean_price), 0) AS growth_pct
FROM sales
JOIN means ON means.town IS NOT DISTINCT FROM sales.town
          AND means.flat_type IS NOT DISTINCT FROM sales.flat_type
          AND means.year = sales.year - 1
GROUP BY sales.year
ORDER BY sales.year
