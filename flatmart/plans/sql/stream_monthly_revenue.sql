SELECT town, year, month_num, count(*) AS total_transactions, sum(resale_price) AS total_revenue
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_time USING (time_id)
GROUP BY town, year, month_num
