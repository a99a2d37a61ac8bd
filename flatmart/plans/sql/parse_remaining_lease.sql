WITH texts AS (
    SELECT remaining_lease, count(*) AS row_count,
           try_cast(regexp_extract(remaining_lease, '([0-9]+)\s*year', 1) AS INTEGER) AS years,
           try_cast(regexp_extract(remaining_lease, '([0-9]+)\s*month', 1) AS INTEGER) AS months,
           regexp_extract(remaining_lease, '^([+-]?[0-9]+)( |$)', 1) AS first_word
    FROM raw_resales
    GROUP BY remaining_lease
)
SELECT remaining_lease, row_count,
       coalesce(years, 0) AS lease_years, coalesce(months, 0) AS lease_months,
       12 * lease_years::BIGINT + lease_months AS remaining_lease_months,
       try_cast(first_word AS INTEGER) AS leading_years
FROM texts
