SELECT row_number() OVER in_order AS lease_id, *
FROM (SELECT DISTINCT lease_commence_date, remaining_lease FROM raw_resales)
WINDOW in_order AS (
    ORDER BY lease_commence_date NULLS FIRST, remaining_lease NULLS FIRST
)
