WITH train AS (
    SELECT * FROM model_train
    WHERE COLUMNS(*) IS NOT NULL
      AND floor_area_sqm::VARCHAR NOT LIKE '%nan' AND storey_avg::VARCHAR NOT LIKE '%nan'
      AND resale_price::VARCHAR NOT LIKE '%nan'
)
SELECT model_test.row_id, count(*) AS train_matches, min(train.row_id) AS first_train_row_id
FROM model_test
JOIN train USING (
    town, flat_type, flat_model, floor_area_sqm, lease_commence_date, transaction_year,
    transaction_month, remaining_lease_months, flat_age, storey_avg, resale_price
)
GROUP BY model_test.row_id
