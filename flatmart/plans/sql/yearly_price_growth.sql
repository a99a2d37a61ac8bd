WITH years AS (
    SELECT year, round(avg(resale_price)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_price
    FROM resale_fact
    JOIN dim_time USING (time_id)
    GROUP BY year
), compared AS (
    SELECT *, lag(avg_price) OVER (ORDER BY year NULLS FIRST) AS prev_year_avg_price,
           100 * (avg_price - prev_year_avg_price) / nullif(prev_year_avg_price, 0) AS growth
    FROM years
)
SELECT year, avg_price, prev_year_avg_price,
       round(growth::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS pct_change
FROM compared
ORDER BY year NULLS FIRST
