SELECT content_tag, size_bytes, count(*) AS n_copies, count(DISTINCT owner_id) AS n_owners,
       min(object_key) AS first_key, (sum(size_bytes) - size_bytes)::BIGINT AS redundant_bytes
FROM classified
WHERE content_tag IS NOT NULL AND size_bytes > 0 AND NOT ends_with(object_key, '/')
GROUP BY content_tag, size_bytes
HAVING n_copies > 1
