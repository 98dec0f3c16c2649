SELECT object_key,
       CASE WHEN rule_id IS NULL THEN 'no_rule'
            WHEN 'read' IN owner_actions THEN 'unknown_owner' ELSE 'no_read_grant' END AS cause,
       owner_id, size_bytes, modified_at
FROM classified
WHERE ('read' IN authenticated_actions
       OR ('read' IN owner_actions AND owner_id IN (SELECT identity_id FROM known))) IS NOT TRUE
