WITH contents AS (
    SELECT * FROM in_folders JOIN key_rules USING (object_key) WHERE child <> ''
)
SELECT identity_id, location_no, prefix, count(object_key) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, max(modified_at) AS modified_at
FROM locations
LEFT JOIN contents ON folder = prefix
    AND ('read' IN authenticated_actions OR ('read' IN owner_actions AND owner_id = identity_id))
GROUP BY ALL
