WITH months AS (
    SELECT year, month_num, count(*) AS total_transactions, sum(resale_price) AS total_revenue
    FROM resale_fact
    JOIN dim_time USING (time_id)
    GROUP BY year, month_num
), compared AS (
    SELECT *, lag(total_revenue) OVER in_time AS prev_revenue,
           100 * (total_revenue - prev_revenue) / nullif(prev_revenue, 0) AS growth
    FROM months
    WINDOW in_time AS (ORDER BY year NULLS FIRST, month_num NULLS FIRST)
)
SELECT year, month_num, total_transactions, total_revenue, prev_revenue,
       round(growth::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS revenue_growth_pct
FROM compared
WHERE prev_revenue IS NOT NULL
ORDER BY year NULLS FIRST, month_num NULLS FIRST
