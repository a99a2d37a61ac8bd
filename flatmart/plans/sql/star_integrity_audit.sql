WITH used AS (
    SELECT 'dim_time' AS dimension, time_id AS id, transaction_id FROM resale_fact
    UNION ALL
    SELECT 'dim_location' AS dimension, location_id AS id, transaction_id FROM resale_fact
    UNION ALL
    SELECT 'dim_flat' AS dimension, flat_id AS id, transaction_id FROM resale_fact
    UNION ALL
    SELECT 'dim_lease' AS dimension, lease_id AS id, transaction_id FROM resale_fact
), members AS (
    SELECT 'dim_time' AS dimension, time_id AS id FROM dim_time
    UNION ALL
    SELECT 'dim_location' AS dimension, location_id AS id FROM dim_location
    UNION ALL
    SELECT 'dim_flat' AS dimension, flat_id AS id FROM dim_flat
    UNION ALL
    SELECT 'dim_lease' AS dimension, lease_id AS id FROM dim_lease
), orphans AS (
    SELECT * FROM used ANTI JOIN members USING (dimension, id)
), unused AS (
    SELECT * FROM members ANTI JOIN used USING (dimension, id)
), conflicts AS (
    SELECT dimension FROM used GROUP BY dimension, transaction_id HAVING count(DISTINCT id) > 1
)
SELECT name AS dimension,
       (SELECT count(*) FROM members WHERE dimension = name) AS member_count,
       (SELECT count(*) FROM orphans WHERE dimension = name) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE dimension = name) AS orphan_ids,
       (SELECT count(*) FROM unused WHERE dimension = name) AS unused_members,
       (SELECT count(*) FROM conflicts WHERE dimension = name) AS conflicting_transactions
FROM (VALUES ('dim_time'), ('dim_location'), ('dim_flat'), ('dim_lease')) AS dimensions(name)
