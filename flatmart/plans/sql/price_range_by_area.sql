SELECT CASE WHEN floor_area_sqm < 70 THEN '< 70 sqm'
            WHEN floor_area_sqm < 80 THEN '70-79 sqm'
            WHEN floor_area_sqm < 90 THEN '80-89 sqm'
            ELSE '>= 90 sqm' END AS area_group,
       max(resale_price) - min(resale_price) AS price_range
FROM resale_fact
JOIN dim_flat USING (flat_id)
GROUP BY area_group
ORDER BY price_range DESC NULLS LAST, area_group
