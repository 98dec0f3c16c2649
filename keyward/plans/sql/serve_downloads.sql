SELECT request_id,
       CASE WHEN NOT allowed THEN 'denied' WHEN body IS NULL THEN 'no_body' ELSE 'served' END AS outcome,
       CASE WHEN allowed THEN octet_length(body) END AS n_bytes,
       CASE WHEN allowed THEN sha256(body) END AS body_sha256
FROM decided LEFT JOIN object_bodies USING (object_key)
WHERE action = 'read' AND ends_with(object_key, '/') IS NOT TRUE
