WITH months AS (
    SELECT DISTINCT month, regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AS is_valid
    FROM raw_resales
)
SELECT row_number() OVER (ORDER BY month NULLS FIRST) AS time_id, month,
       CASE WHEN is_valid THEN month[1:4]::INTEGER END AS year,
       CASE WHEN is_valid THEN month[6:7]::INTEGER END AS month_num,
       (month_num + 2) // 3 AS quarter
FROM months
