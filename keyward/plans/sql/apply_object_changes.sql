SELECT object_key, size_bytes, modified_at
FROM entries
QUALIFY step = max(step) OVER (PARTITION BY object_key) AND action = 'write'
