WITH towns AS (
    SELECT town, sum(resale_price) AS town_revenue
    FROM (SELECT DISTINCT * FROM raw_resales)
    GROUP BY town
), shares AS (
    SELECT *, sum(town_revenue) OVER () AS grand_total,
           100 * town_revenue / nullif(grand_total, 0) AS percentage
    FROM towns
)
SELECT (dense_rank() OVER (ORDER BY town_revenue DESC NULLS LAST))::INTEGER AS rank,
       town, town_revenue, grand_total,
       round(percentage::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS market_share_pct
FROM shares
ORDER BY rank, town NULLS FIRST
