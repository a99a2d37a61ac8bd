SELECT row_number() OVER in_order AS location_id, *
FROM (SELECT DISTINCT town, street_name, block FROM raw_resales)
WINDOW in_order AS (
    ORDER BY town NULLS FIRST, street_name NULLS FIRST, block NULLS FIRST
)
