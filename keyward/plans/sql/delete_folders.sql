SELECT o.object_key, request_id, identity_id, folder, o.size_bytes
FROM in_folders o SEMI JOIN plain_keys USING (object_key)
JOIN changes ON changes.object_key = folder AND action = 'delete'
QUALIFY row_number() OVER (PARTITION BY o.object_key ORDER BY ts, request_id) = 1
