WITH pairs AS (
    SELECT *, resale_price - prediction AS miss
    FROM price_estimates
    WHERE resale_price::VARCHAR NOT LIKE '%nan' AND prediction::VARCHAR NOT LIKE '%nan'
), metrics AS (
    SELECT model, count(*)::DOUBLE AS count,
           sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
           1 - avg(miss * miss) / nullif(var_pop(resale_price), 0) AS r2,
           avg(100 * abs(miss / nullif(resale_price, 0))) AS mape
    FROM pairs
    WHERE model IS NOT NULL
    GROUP BY model
)
SELECT * FROM metrics_log
UNION ALL
SELECT '20260131T120000Z', '2026-01-31T12:00:00+00:00', model, metric, value
FROM metrics UNPIVOT INCLUDE NULLS (value FOR metric IN (rmse, mse, mae, r2, mape, count))
