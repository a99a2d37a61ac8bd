SELECT min(floor_area_sqm) AS min_area, max(floor_area_sqm) AS max_area
FROM dim_flat
