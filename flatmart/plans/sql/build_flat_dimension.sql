SELECT row_number() OVER in_order AS flat_id, *
FROM (SELECT DISTINCT flat_type, flat_model, storey_range, floor_area_sqm FROM raw_resales)
WINDOW in_order AS (
    ORDER BY flat_type NULLS FIRST, flat_model NULLS FIRST, storey_range NULLS FIRST,
             floor_area_sqm NULLS FIRST
)
