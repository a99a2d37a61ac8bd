WITH sales AS (
    SELECT DISTINCT true AS in_extract, * FROM raw_resales
    UNION ALL BY NAME
    SELECT false AS in_extract, *
    FROM resale_fact
    JOIN dim_location USING (location_id)
    JOIN dim_flat USING (flat_id)
    JOIN dim_time USING (time_id)
    JOIN dim_lease USING (lease_id)
), numbers AS (
    SELECT in_extract, column_name,
           CASE WHEN amount::VARCHAR NOT LIKE '%nan' THEN amount END AS amount
    FROM (
        SELECT in_extract, unnest(['floor_area_sqm', 'resale_price']) AS column_name,
               unnest([floor_area_sqm, resale_price]) AS amount
        FROM sales
    )
), deciles AS (
    SELECT column_name, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT column_name, list(amount ORDER BY amount) AS ordered
        FROM numbers
        WHERE NOT in_extract AND amount IS NOT NULL
        GROUP BY column_name
    )
), cells AS (
    SELECT in_extract,
           unnest(['town', 'flat_type', 'flat_model', 'storey_range', 'lease_commence_date'])
               AS column_name,
           unnest([town, flat_type, flat_model, storey_range, lease_commence_date::VARCHAR])
               AS value
    FROM sales
    UNION ALL
    SELECT in_extract, column_name,
           CASE WHEN amount IS NOT NULL
                THEN coalesce(len([edge FOR edge IN edges IF edge < amount]), 0)::VARCHAR END
    FROM numbers LEFT JOIN deciles USING (column_name)
), counts AS (
    SELECT column_name, value,
           count(*) FILTER (in_extract) AS extract_count,
           count(*) FILTER (NOT in_extract) AS stored_count
    FROM cells
    GROUP BY column_name, value
), gaps AS (
    SELECT *, abs(extract_count / nullif(sum(extract_count) OVER whole, 0)
                  - stored_count / nullif(sum(stored_count) OVER whole, 0)) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, value,
       row_number() OVER (
           PARTITION BY column_name ORDER BY extract_count DESC, value NULLS FIRST
       ) AS position,
       extract_count, stored_count, sum(gap) OVER (PARTITION BY column_name) / 2 AS column_shift
FROM gaps
