WITH pairs AS (
    SELECT *, resale_price - prediction AS miss
    FROM price_estimates
    WHERE resale_price::VARCHAR NOT LIKE '%nan' AND prediction::VARCHAR NOT LIKE '%nan'
)
SELECT model, town, flat_type, count(*) AS pair_count,
       avg(resale_price) AS mean_price, avg(prediction) AS mean_prediction,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(100 * abs(miss / nullif(resale_price, 0))) AS mape
FROM pairs
GROUP BY model, town, flat_type
