WITH pairs AS (
    SELECT *, resale_price - prediction AS miss
    FROM price_estimates
    WHERE resale_price::VARCHAR NOT LIKE '%nan' AND prediction::VARCHAR NOT LIKE '%nan'
)
SELECT model, count(*) AS pair_count,
       sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
       1 - avg(miss * miss) / nullif(var_pop(resale_price), 0) AS r2,
       avg(100 * abs(miss / nullif(resale_price, 0))) AS mape
FROM pairs
GROUP BY model
