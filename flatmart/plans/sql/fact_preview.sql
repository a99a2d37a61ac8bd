SELECT *
FROM resale_fact
ORDER BY transaction_id, flat_id
LIMIT 50
