WITH pairs AS (
    SELECT *, resale_price - prediction AS miss
    FROM price_estimates
    WHERE resale_price::VARCHAR NOT LIKE '%nan' AND prediction::VARCHAR NOT LIKE '%nan'
), metrics AS (
    SELECT model, count(*) AS evaluated,
           sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
           1 - avg(miss * miss) / nullif(var_pop(resale_price), 0) AS r2,
           avg(100 * abs(miss / nullif(resale_price, 0))) AS mape
    FROM pairs
    GROUP BY model
), models AS (
    SELECT model, count(*) AS total FROM price_estimates GROUP BY model
)
SELECT models.model, coalesce(evaluated, 0) AS pair_count, total - pair_count AS skipped_count,
       rmse, mse, mae, r2, mape
FROM models
LEFT JOIN metrics ON metrics.model IS NOT DISTINCT FROM models.model
