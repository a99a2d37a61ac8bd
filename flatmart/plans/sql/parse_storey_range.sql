WITH texts AS (
    SELECT storey_range, count(*) AS row_count, string_split(storey_range, ' TO ') AS pieces
    FROM raw_resales
    GROUP BY storey_range
)
SELECT storey_range, row_count,
       try_cast(regexp_extract(pieces[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS storey_lower,
       try_cast(regexp_extract(pieces[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS storey_upper,
       (storey_lower::DOUBLE + storey_upper) / 2 AS storey_avg
FROM texts
