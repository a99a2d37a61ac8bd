SELECT transaction_id, time_id, location_id, flat_id, lease_id, resale_price, town, street_name,
       block, flat_type, flat_model, storey_range, floor_area_sqm, month, year, month_num,
       quarter, lease_commence_date, remaining_lease
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_flat USING (flat_id)
JOIN dim_time USING (time_id)
JOIN dim_lease USING (lease_id)
ORDER BY resale_price DESC NULLS LAST, transaction_id, flat_id
LIMIT 20
