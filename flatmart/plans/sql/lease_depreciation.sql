WITH sales AS (
    SELECT resale_price / nullif(floor_area_sqm, 0) AS unit_price,
           try_cast(regexp_extract(remaining_lease, '^([+-]?[0-9]+)( |$)', 1) AS INTEGER) AS years
    FROM resale_fact
    JOIN dim_lease USING (lease_id)
    JOIN dim_flat USING (flat_id)
)
SELECT CASE WHEN years >= 90 THEN '1. Rat moi (>= 90 nam)'
            WHEN years >= 70 THEN '2. Trung binh (70 - 89 nam)'
            WHEN years >= 50 THEN '3. Cu (50 - 69 nam)'
            ELSE '4. Rat cu (< 50 nam)' END AS lease_status,
       count(*) AS total_sales,
       round(avg(unit_price)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_price_per_sqm
FROM sales
GROUP BY lease_status
ORDER BY lease_status
