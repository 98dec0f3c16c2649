WITH stored AS (
    SELECT object_key FROM objects UNION SELECT object_key FROM object_bodies
), stranded AS (
    SELECT object_key, owner_id, holders.identity_id AS holder_id, known.created_at,
           split_part(object_key, '/', 1) || '/' || holders.identity_id
               || regexp_replace(object_key, '^[^/]+/[^/]+', '') AS target_key
    FROM stored JOIN key_rules USING (object_key)
    JOIN known ON known.identity_id = owner_id
    JOIN holders ON address = lower(trim(email, ' ')) AND holders.identity_id <> owner_id
)
SELECT object_key, owner_id, holder_id, target_key,
       CASE WHEN holder_id IN ('.', '..') OR target_key IN (SELECT object_key FROM stored) THEN 'blocked'
            WHEN row_number() OVER (PARTITION BY target_key ORDER BY created_at DESC, owner_id DESC) > 1
            THEN 'outranked'
            ELSE 'transferred' END AS outcome
FROM stranded
