WITH runs AS (
    SELECT model, run_id, created_at_utc,
           max(value) FILTER (metric = 'rmse') AS rmse,
           max(value) FILTER (metric = 'mse') AS mse,
           max(value) FILTER (metric = 'mae') AS mae,
           max(value) FILTER (metric = 'r2') AS r2,
           max(value) FILTER (metric = 'mape') AS mape,
           max(value) FILTER (metric = 'count') AS pair_count
    FROM metrics_log
    GROUP BY model, run_id, created_at_utc
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY model) AS run_count
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY created_at_utc DESC, run_id DESC) = 1
)
SELECT model, (dense_rank() OVER (ORDER BY rmse NULLS LAST))::INTEGER AS rank, run_count,
       run_id, created_at_utc, rmse, mse, mae, r2, mape, pair_count
FROM latest
ORDER BY rank, model
