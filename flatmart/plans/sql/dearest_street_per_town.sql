SELECT street_name, town,
       round(avg(resale_price)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_price
FROM resale_fact
JOIN dim_location USING (location_id)
GROUP BY town, street_name
QUALIFY row_number() OVER (
    PARTITION BY town ORDER BY avg(resale_price) DESC NULLS LAST, street_name NULLS FIRST
) = 1
ORDER BY avg_price DESC NULLS LAST, town NULLS FIRST
