WITH quarters AS (
    SELECT town, year, quarter, count(*) AS total_transactions, sum(resale_price) AS total_revenue
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_time USING (time_id)
    WHERE year IS NOT NULL AND quarter IS NOT NULL
    GROUP BY town, year, quarter
)
SELECT *, lag(total_revenue) OVER (PARTITION BY town ORDER BY year, quarter) AS prev_revenue,
       100 * (total_revenue - prev_revenue) / nullif(prev_revenue, 0) AS revenue_growth_pct
FROM quarters
