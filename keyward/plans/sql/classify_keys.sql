SELECT object_key, rule_id, owner_id,
       object_key[length(root || '/' || coalesce(owner_id || '/', '')) + 1:] AS relative_key
FROM classified LEFT JOIN access_rules USING (rule_id)
