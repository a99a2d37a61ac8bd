WITH times AS (
    SELECT time_id, min(time_id) OVER (PARTITION BY month, year, month_num, quarter) AS new_time
    FROM dim_time
), locations AS (
    SELECT location_id,
           min(location_id) OVER (PARTITION BY town, street_name, block) AS new_location
    FROM dim_location
), flats AS (
    SELECT flat_id, min(flat_id) OVER (
               PARTITION BY flat_type, flat_model, storey_range, floor_area_sqm
           ) AS new_flat
    FROM dim_flat
), leases AS (
    SELECT lease_id,
           min(lease_id) OVER (PARTITION BY lease_commence_date, remaining_lease) AS new_lease
    FROM dim_lease
), matched AS (
    SELECT *, new_time + new_location + new_flat + new_lease IS NULL AS is_orphan
    FROM resale_fact
    LEFT JOIN times USING (time_id)
    LEFT JOIN locations USING (location_id)
    LEFT JOIN flats USING (flat_id)
    LEFT JOIN leases USING (lease_id)
), judged AS (
    SELECT *, NOT is_orphan
              AND flat_id = min(flat_id) OVER (PARTITION BY transaction_id, is_orphan) AS is_kept
    FROM matched
)
SELECT transaction_id, flat_id AS stored_flat_id,
       CASE WHEN is_orphan THEN 'orphan' WHEN is_kept THEN 'kept' ELSE 'multiplied' END AS status,
       if(is_kept, new_time, time_id) AS time_id,
       if(is_kept, new_location, location_id) AS location_id,
       if(is_kept, new_flat, flat_id) AS flat_id,
       if(is_kept, new_lease, lease_id) AS lease_id,
       resale_price
FROM judged
