SELECT r.request_id, r.object_key,
       CASE WHEN step IS NULL THEN 'not_found' WHEN step = 0 THEN 'listed'
            WHEN e.action = 'write' THEN 'written' ELSE 'deleted' END AS origin,
       e.request_id AS change_request_id, e.identity_id AS changed_by,
       CASE WHEN e.action = 'write' THEN e.size_bytes END AS size_bytes
FROM decided r
LEFT JOIN entries e ON e.object_key = r.object_key AND (step = 0 OR (e.ts, e.request_id) < (r.ts, r.request_id))
WHERE allowed AND r.action = 'read' AND NOT ends_with(r.object_key, '/')
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY step DESC) = 1
