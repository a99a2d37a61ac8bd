WITH sales AS (
    SELECT flat_type, flat_model, count(*) AS sale_count
    FROM (SELECT DISTINCT * FROM raw_resales)
    GROUP BY flat_type, flat_model
)
SELECT sales.*, count(flat_id) AS flat_variants, sum(sale_count)::BIGINT AS joined_rows
FROM sales
LEFT JOIN dim_flat
       ON dim_flat.flat_type IS NOT DISTINCT FROM sales.flat_type
      AND dim_flat.flat_model IS NOT DISTINCT FROM sales.flat_model
GROUP BY ALL
