SELECT town, flat_type, flat_model,
       floor_area_sqm::DOUBLE AS floor_area_sqm,
       lease_commence_date::DOUBLE AS lease_commence_date,
       transaction_year::DOUBLE AS transaction_year,
       transaction_month::DOUBLE AS transaction_month,
       remaining_lease_months::DOUBLE AS remaining_lease_months,
       flat_age::DOUBLE AS flat_age,
       storey_avg::DOUBLE AS storey_avg,
       resale_price::DOUBLE AS resale_price
FROM model_train
WHERE COLUMNS(*) IS NOT NULL
  AND floor_area_sqm::VARCHAR NOT LIKE '%nan' AND storey_avg::VARCHAR NOT LIKE '%nan'
  AND resale_price::VARCHAR NOT LIKE '%nan'
