SELECT object_key, size_bytes, modified_at,
       object_key IN (SELECT object_key FROM changes WHERE ts > TIMESTAMP '2025-03-12 12:00') AS changed_later
FROM entries
WHERE step = 0 OR ts <= TIMESTAMP '2025-03-12 12:00'
QUALIFY step = max(step) OVER (PARTITION BY object_key) AND action = 'write'
