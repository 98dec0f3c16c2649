SELECT owner_id, count(objects.object_key) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       count(body) AS n_bodies, coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM objects FULL JOIN object_bodies USING (object_key) JOIN key_rules USING (object_key)
WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT identity_id FROM known)
GROUP BY ALL
