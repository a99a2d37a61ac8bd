SELECT count(*) AS total_flats
FROM dim_flat
WHERE floor_area_sqm >= 200
