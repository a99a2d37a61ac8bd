WITH sizes AS (
    SELECT 'resale_fact' AS table_name, count(*) AS row_count FROM resale_fact
    UNION ALL
    SELECT 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
    UNION ALL
    SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
    UNION ALL
    SELECT 'dim_flat' AS table_name, count(*) AS row_count FROM dim_flat
    UNION ALL
    SELECT 'dim_lease' AS table_name, count(*) AS row_count FROM dim_lease
)
SELECT table_name, column_name, ordinal_position AS position,
       CASE stored.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(stored.data_type) END AS data_type,
       stored.data_type <> 'VARCHAR' AS is_numeric, row_count,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS column_count
FROM information_schema.columns AS stored
JOIN sizes USING (table_name)
