SELECT row_number() OVER in_order AS transaction_id, *
FROM (SELECT DISTINCT * FROM raw_resales)
WINDOW in_order AS (
    ORDER BY month NULLS FIRST, town NULLS FIRST, flat_type NULLS FIRST, block NULLS FIRST,
             street_name NULLS FIRST, storey_range NULLS FIRST, floor_area_sqm NULLS FIRST,
             flat_model NULLS FIRST, lease_commence_date NULLS FIRST, remaining_lease NULLS FIRST,
             resale_price NULLS FIRST
)
