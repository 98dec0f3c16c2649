WITH hidden AS (
    SELECT identity_id, owner_id, size_bytes
    FROM known k
    JOIN classified o ON 'read' IN authenticated_actions OR ('read' IN owner_actions AND owner_id = identity_id)
    ANTI JOIN locations l ON l.identity_id = k.identity_id AND starts_with(o.object_key, l.prefix)
)
SELECT identity_id, count(hidden.identity_id) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       count(DISTINCT owner_id) AS n_owners
FROM known LEFT JOIN hidden USING (identity_id)
GROUP BY ALL
