SELECT owner_id, count(*) AS n_files, sum(octet_length(body))::BIGINT AS n_bytes,
       sha256(string_agg(sha256(body) || ' ' || object_key || chr(10), '' ORDER BY object_key)) AS manifest_sha256
FROM object_bodies JOIN key_rules USING (object_key) JOIN known ON identity_id = owner_id
WHERE NOT ends_with(object_key, '/')
GROUP BY ALL
