SELECT town,
       CASE WHEN storey_range IN ('01 TO 03', '04 TO 06') THEN 'Low Floor'
            WHEN storey_range IN ('07 TO 09', '10 TO 12') THEN 'Mid Floor'
            ELSE 'High Floor' END AS floor_group,
       count(*) AS count_flat
FROM resale_fact
JOIN dim_location USING (location_id)
JOIN dim_flat USING (flat_id)
GROUP BY town, floor_group
QUALIFY row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, floor_group) = 1
ORDER BY town NULLS FIRST
