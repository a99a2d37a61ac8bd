WITH RECURSIVE trimmed AS (
    SELECT town, flat_type, 0 AS rounds, count(*) AS total, list(resale_price) AS prices
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    WHERE town IS NOT NULL AND flat_type IS NOT NULL AND resale_price IS NOT NULL
    GROUP BY town, flat_type
    UNION ALL
    SELECT town, flat_type, rounds + 1, total, [price FOR price IN prices IF price <= cutoff]
    FROM (SELECT *, list_avg(prices) + 2.5 * list_stddev_samp(prices) AS cutoff FROM trimmed)
    WHERE list_max(prices) > cutoff AND list_max(prices) > list_min(prices)
)
SELECT town, flat_type, rounds, len(prices) AS kept_count, total - len(prices) AS removed_count,
       list_avg(prices) AS mean_price, list_stddev_samp(prices) AS std_price,
       list_max(prices) AS max_price
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY town, flat_type)
