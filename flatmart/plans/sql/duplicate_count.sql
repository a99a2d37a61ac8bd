WITH counts AS (
    SELECT (SELECT count(*) FROM raw_resales) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_resales)) AS distinct_rows
)
SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM counts
