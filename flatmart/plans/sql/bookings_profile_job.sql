WITH once AS (
    SELECT DISTINCT * FROM hotel_bookings
), counts AS (
    SELECT (SELECT count(*) FROM hotel_bookings) AS "rows",
           (SELECT count(*) FROM (DESCRIBE hotel_bookings)) AS "columns",
           (SELECT count(*) FROM once) AS distinct_rows
), shape AS (
    SELECT *, "rows" - distinct_rows AS duplicate_rows FROM counts
), nulls AS (
    SELECT 'nulls_before' AS section, count(*) - count(COLUMNS(*)) FROM hotel_bookings
    UNION ALL
    SELECT 'nulls_after', count(*) - count(COLUMNS(*)) FROM once
), categories AS (
    SELECT hotel, arrival_date_month, children::VARCHAR AS children, babies::VARCHAR AS babies,
           market_segment, distribution_channel, reserved_room_type, assigned_room_type,
           deposit_type, reservation_status, customer_type
    FROM once
), numbers AS (
    SELECT COLUMNS(['lead_days', 'arrival_year', 'nights', 'adults', 'children', 'babies',
                    'daily_rate', 'loyalty_points'])::DOUBLE
    FROM (FROM once UNION ALL BY NAME SELECT NULL AS hotel)  -- keeps the columns of an empty table
), described AS (
    SELECT column_name, count(number)::DOUBLE AS count, avg(number) AS mean,
           stddev_samp(number) AS stddev, min(number) AS min, max(number) AS max
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT 'shape' AS section, NULL::VARCHAR AS column_name, item, value::DOUBLE AS value
FROM shape UNPIVOT (value FOR item IN (COLUMNS(*)))
UNION ALL
SELECT section, column_name, NULL, value
FROM nulls UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (section))))
UNION ALL
SELECT 'frequency', column_name, item, count(*)
FROM categories UNPIVOT INCLUDE NULLS (item FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, item
UNION ALL
SELECT 'describe', column_name, item, value
FROM described UNPIVOT INCLUDE NULLS (value FOR item IN (count, mean, stddev, min, max))
