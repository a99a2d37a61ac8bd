WITH reported AS (
    SELECT DISTINCT struct_pack(month, town, flat_type, block, street_name, storey_range,
               floor_area_sqm, flat_model, lease_commence_date, remaining_lease) AS sale,
           resale_price
    FROM raw_resales
    WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
), held AS (
    SELECT transaction_id, resale_price,
           struct_pack(month, town, flat_type, block, street_name, storey_range,
               floor_area_sqm, flat_model, lease_commence_date, remaining_lease) AS sale
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    JOIN dim_time USING (time_id)
    JOIN dim_lease USING (lease_id)
), both_sides AS (
    SELECT *, true AS is_held FROM held UNION ALL BY NAME SELECT *, false AS is_held FROM reported
), compared AS (
    SELECT *, count(DISTINCT is_held) OVER (PARTITION BY sale, resale_price) = 2
              OR bool_and(is_held) OVER (PARTITION BY sale.month) AS agreed
    FROM both_sides
), paired AS (
    SELECT *, count(*) OVER alike = 2 AND count(DISTINCT is_held) OVER alike = 2 AS is_pair,
           max(resale_price) FILTER (NOT is_held) OVER alike AS reported_price
    FROM compared
    WINDOW alike AS (PARTITION BY sale, agreed)
)
SELECT CASE WHEN agreed THEN 'unchanged' WHEN is_pair THEN 'corrected'
            WHEN is_held THEN 'withdrawn' ELSE 'added' END AS change,
       transaction_id AS stored_transaction_id,
       CASE WHEN is_held THEN resale_price END AS stored_price,
       sale.*,
       CASE WHEN is_pair AND NOT agreed THEN reported_price ELSE resale_price END AS resale_price
FROM paired
WHERE is_held OR NOT (agreed OR is_pair)
