WITH towns AS (
    SELECT town, count(*) AS n, list(resale_price ORDER BY resale_price) AS prices
    FROM resale_fact
    JOIN dim_location USING (location_id)
    WHERE resale_price IS NOT NULL
    GROUP BY town
)
SELECT town, n AS sale_count, prices[1] AS min_value, prices[(n + 3) // 4] AS q1,
       prices[(n + 1) // 2] AS median, prices[(3 * n + 3) // 4] AS q3, prices[n] AS max_value
FROM towns
