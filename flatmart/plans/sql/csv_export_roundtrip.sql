SELECT * REPLACE (
    nullif(hotel, '') AS hotel,
    nullif(arrival_date_month, '') AS arrival_date_month,
    nullif(market_segment, '') AS market_segment,
    nullif(distribution_channel, '') AS distribution_channel,
    nullif(reserved_room_type, '') AS reserved_room_type,
    nullif(assigned_room_type, '') AS assigned_room_type,
    nullif(deposit_type, '') AS deposit_type,
    nullif(customer_type, '') AS customer_type,
    nullif(reservation_status, '') AS reservation_status,
    nullif(remarks, '') AS remarks
)
FROM hotel_bookings
