WITH repeated AS (
    SELECT * FROM hotel_bookings GROUP BY ALL HAVING count(*) > 1
)
SELECT * FROM repeated
UNION ALL
SELECT * FROM repeated
