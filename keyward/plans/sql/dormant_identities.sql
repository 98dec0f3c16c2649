WITH recent AS (
    FROM decided WHERE ts > (SELECT max(ts) - INTERVAL 14 DAYS FROM requests)
)
SELECT identity_id,
       (SELECT max(ts) FROM decided WHERE identity_id = k.identity_id AND allowed) AS last_allowed_at,
       (SELECT count(*) FROM recent WHERE identity_id = k.identity_id) AS n_denied_since,
       (SELECT count(*) FROM classified WHERE owner_id = k.identity_id) AS n_objects,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM classified WHERE owner_id = k.identity_id) AS size_bytes
FROM known k ANTI JOIN (FROM recent WHERE allowed) USING (identity_id)
