WITH raw_nulls AS (
    SELECT count(*) - count(COLUMNS(*)) FROM raw_resales
), train_nulls AS (
    SELECT count(*) - count(COLUMNS(*)) FROM model_train
)
SELECT 'raw_resales' AS table_name, *
FROM (UNPIVOT raw_nulls ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'model_train', *
FROM (UNPIVOT train_nulls ON COLUMNS(*) INTO NAME column_name VALUE null_count)
ORDER BY table_name, null_count DESC, column_name
