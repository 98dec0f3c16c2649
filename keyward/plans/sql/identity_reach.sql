SELECT identity_id, action, count(object_key) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM (SELECT identity_id, unnest(['read', 'write', 'delete']) AS action FROM known)
LEFT JOIN classified ON action IN authenticated_actions OR (action IN owner_actions AND owner_id = identity_id)
GROUP BY ALL
