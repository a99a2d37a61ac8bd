WITH towns AS (
    SELECT town, sum(resale_price) AS town_revenue
    FROM resale_fact
    JOIN dim_location USING (location_id)
    WHERE resale_price IS NOT NULL
    GROUP BY town
)
SELECT (row_number() OVER largest_first)::INTEGER AS position, town, town_revenue,
       sum(town_revenue) OVER largest_first AS cumulative_revenue,
       100 * cumulative_revenue / nullif(sum(town_revenue) OVER (), 0) AS cumulative_share_pct
FROM towns
WINDOW largest_first AS (ORDER BY town_revenue DESC, town NULLS FIRST)
ORDER BY position
