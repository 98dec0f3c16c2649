WITH copies AS (
    SELECT *, prefix || 'archive/' || object_key[length(prefix) + 1:] AS target_key,
           authenticated_actions || CASE WHEN owner_id = 'id-1' THEN owner_actions ELSE [] END AS rights
    FROM classified JOIN caller_locations ON starts_with(object_key, prefix || 'photos/')
)
SELECT object_key, target_key,
       CASE WHEN list_has_all(rights, ['read', 'write']) IS NOT TRUE THEN 'denied'
            WHEN target_key IN (SELECT object_key FROM objects) THEN 'blocked' ELSE 'copied' END AS outcome,
       size_bytes
FROM copies
