SELECT sale.*,
       (SELECT min(time_id) FROM dim_time AS member
        WHERE member.month IS NOT DISTINCT FROM sale.month) AS time_id,
       (SELECT min(location_id) FROM dim_location AS member
        WHERE member.town IS NOT DISTINCT FROM sale.town
          AND member.street_name IS NOT DISTINCT FROM sale.street_name
          AND member.block IS NOT DISTINCT FROM sale.block) AS location_id,
       (SELECT min(flat_id) FROM dim_flat AS member
        WHERE member.flat_type IS NOT DISTINCT FROM sale.flat_type
          AND member.flat_model IS NOT DISTINCT FROM sale.flat_model
          AND member.storey_range IS NOT DISTINCT FROM sale.storey_range
          AND member.floor_area_sqm IS NOT DISTINCT FROM sale.floor_area_sqm) AS flat_id,
       (SELECT min(lease_id) FROM dim_lease AS member
        WHERE member.lease_commence_date IS NOT DISTINCT FROM sale.lease_commence_date
          AND member.remaining_lease IS NOT DISTINCT FROM sale.remaining_lease) AS lease_id
FROM raw_resales AS sale
