WITH files AS (
    SELECT rule_id, size_bytes, lower(regexp_extract(object_key, '[^/]\.([^./]*)$', 1)) AS extension
    FROM classified
    WHERE NOT ends_with(object_key, '/')
)
SELECT ['rule_and_type', 'rule', 'type', 'all'][grouping(rule_id, extension) + 1] AS grain, rule_id, extension,
       count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       max(files.size_bytes) AS max_size_bytes
FROM files
GROUP BY CUBE (rule_id, extension)
