SELECT action, object_key, size_bytes, modified_at
FROM (SELECT *, unnest(['read', 'write', 'delete']) AS action FROM classified)
WHERE action IN authenticated_actions OR (action IN owner_actions AND owner_id = 'id-1')
