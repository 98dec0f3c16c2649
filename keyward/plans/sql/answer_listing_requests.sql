WITH folders AS (
    SELECT folder, count(DISTINCT child) FILTER (ends_with(child, '/')) AS n_folders,
           count(DISTINCT child) FILTER (NOT ends_with(child, '/')) AS n_files, sum(size_bytes) AS n_bytes
    FROM in_folders SEMI JOIN plain_keys USING (object_key)
    WHERE child <> ''
    GROUP BY ALL
)
SELECT request_id, object_key AS prefix, allowed,
       CASE WHEN allowed THEN coalesce(n_folders, 0) END AS n_folders,
       CASE WHEN allowed THEN coalesce(n_files, 0) END AS n_files,
       CASE WHEN allowed THEN coalesce(n_bytes, 0)::BIGINT END AS size_bytes
FROM decided LEFT JOIN folders ON folder = object_key
WHERE action = 'read' AND ends_with(object_key, '/')
