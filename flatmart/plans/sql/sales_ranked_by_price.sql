SELECT row_number() OVER (
           ORDER BY resale_price DESC NULLS LAST, transaction_id, flat_id
       ) AS position,
       dense_rank() OVER (ORDER BY resale_price DESC NULLS LAST) AS price_rank,
       transaction_id, flat_id, resale_price
FROM resale_fact
ORDER BY position
