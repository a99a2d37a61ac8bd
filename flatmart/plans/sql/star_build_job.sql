SELECT row_number() OVER (
           ORDER BY month NULLS FIRST, town NULLS FIRST, flat_type NULLS FIRST, block NULLS FIRST,
                    street_name NULLS FIRST, storey_range NULLS FIRST, floor_area_sqm NULLS FIRST,
                    flat_model NULLS FIRST, lease_commence_date NULLS FIRST,
                    remaining_lease NULLS FIRST, resale_price NULLS FIRST
       ) AS transaction_id,
       dense_rank() OVER (
           ORDER BY month NULLS FIRST
       ) AS time_id,
       dense_rank() OVER (
           ORDER BY town NULLS FIRST, street_name NULLS FIRST, block NULLS FIRST
       ) AS location_id,
       dense_rank() OVER (
           ORDER BY flat_type NULLS FIRST, flat_model NULLS FIRST, storey_range NULLS FIRST,
                    floor_area_sqm NULLS FIRST
       ) AS flat_id,
       dense_rank() OVER (
           ORDER BY lease_commence_date NULLS FIRST, remaining_lease NULLS FIRST
       ) AS lease_id,
       resale_price
FROM (SELECT DISTINCT * FROM raw_resales)
