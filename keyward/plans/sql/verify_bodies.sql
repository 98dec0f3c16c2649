SELECT object_key,
       CASE WHEN objects.object_key IS NULL THEN 'unlisted' WHEN size_bytes IS NULL THEN 'size_unknown'
            WHEN size_bytes <> octet_length(body) THEN 'size_differs' ELSE 'ok' END AS status,
       octet_length(body) AS body_bytes, size_bytes AS listed_bytes, sha256(body) AS body_sha256
FROM object_bodies LEFT JOIN objects USING (object_key)
