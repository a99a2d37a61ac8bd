WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
                     AND town IS NOT NULL AND flat_type IS NOT NULL
                THEN 12 * left(month, 4)::INT + right(month, 2)::INT END AS month_no,
           CASE WHEN isfinite(floor_area_sqm) AND floor_area_sqm > 0
                THEN floor_area_sqm END AS area,
           CASE WHEN isfinite(resale_price) AND resale_price > 0 AND month_no IS NOT NULL
                THEN resale_price / area END AS unit_price
    FROM (SELECT DISTINCT * FROM raw_resales)
), compared AS (
    SELECT *,
           count(unit_price) OVER in_town AS town_count,
           median(unit_price) OVER in_town AS town_median,
           count(unit_price) OVER in_street AS street_count,
           median(unit_price) OVER in_street AS street_median,
           street_name IS NOT NULL AND street_count >= 5 AS by_street
    FROM sales
    WINDOW in_town AS (
        PARTITION BY town, flat_type
        ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING
    ), in_street AS (
        PARTITION BY town, flat_type, street_name
        ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price,
       CASE WHEN by_street THEN 'street' WHEN town_count > 0 THEN 'town' END AS basis,
       if(by_street, street_count, town_count) AS comparable_count,
       area * if(by_street, street_median, town_median) AS estimate
FROM compared
