SELECT object_key, count(*) FILTER (action = 'write') OVER steps AS version_no, request_id, identity_id,
       size_bytes, modified_at AS valid_from, lead(ts) OVER steps AS valid_to, lead(action) OVER steps AS ended_by
FROM entries
WINDOW steps AS (PARTITION BY object_key ORDER BY step)
QUALIFY action = 'write'
