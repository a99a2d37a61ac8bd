SELECT DISTINCT *
FROM raw_resales
