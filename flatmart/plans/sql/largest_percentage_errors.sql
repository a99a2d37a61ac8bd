WITH pairs AS (
    SELECT *, 100 * abs((resale_price - prediction) / resale_price) AS pct_error
    FROM price_estimates
    WHERE resale_price::VARCHAR NOT LIKE '%nan' AND prediction::VARCHAR NOT LIKE '%nan'
      AND resale_price <> 0
)
SELECT model, (row_number() OVER worst_first)::INTEGER AS rank,
       town, flat_type, resale_price, prediction, pct_error
FROM pairs
WINDOW worst_first AS (
    PARTITION BY model
    ORDER BY pct_error DESC, resale_price, prediction, town NULLS FIRST, flat_type NULLS FIRST
)
QUALIFY rank <= 20
