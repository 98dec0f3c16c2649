WITH expected AS (
    FROM entries WHERE step = 0 OR ts < TIMESTAMP '2025-03-17'
    QUALIFY step = max(step) OVER (PARTITION BY object_key)
)
SELECT object_key,
       CASE WHEN action = 'write' AND l.object_key IS NULL THEN 'missing'
            WHEN action IS DISTINCT FROM 'write' AND l.object_key IS NOT NULL THEN 'unexpected'
            WHEN e.size_bytes <> l.size_bytes THEN 'size_differs' END AS finding,
       CASE WHEN action = 'write' THEN e.size_bytes END AS expected_bytes, l.size_bytes AS listed_bytes,
       request_id AS last_request_id
FROM expected e FULL JOIN objects_relisted l USING (object_key)
WHERE finding IS NOT NULL
