WITH parsed AS (
    SELECT *, regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AS is_valid,
           try_cast(regexp_extract(remaining_lease, '([0-9]+)\s*year', 1) AS INTEGER) AS years,
           try_cast(regexp_extract(remaining_lease, '([0-9]+)\s*month', 1) AS INTEGER) AS months,
           string_split(storey_range, ' TO ') AS pieces,
           try_cast(regexp_extract(pieces[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS lowest,
           try_cast(regexp_extract(pieces[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS highest
    FROM (SELECT DISTINCT * FROM raw_resales)
)
SELECT town, flat_type, floor_area_sqm, flat_model, lease_commence_date, resale_price,
       CASE WHEN is_valid THEN month[1:4]::INTEGER END AS transaction_year,
       CASE WHEN is_valid THEN month[6:7]::INTEGER END AS transaction_month,
       12 * coalesce(years, 0)::BIGINT + coalesce(months, 0) AS remaining_lease_months,
       transaction_year - lease_commence_date AS flat_age,
       (lowest::DOUBLE + highest) / 2 AS storey_avg
FROM parsed
