WITH RECURSIVE walk(object_key, rest, kept) AS (
    SELECT DISTINCT object_key, string_split(object_key, '/'), []::VARCHAR[]
    FROM requests
    WHERE list_has_any(string_split(object_key, '/'), ['.', '..'])
    UNION ALL
    SELECT object_key, rest[2:],
           CASE rest[1] WHEN '.' THEN kept WHEN '..' THEN array_pop_back(kept) ELSE list_append(kept, rest[1]) END
    FROM walk
    WHERE len(rest) > 0 AND NOT (rest[1] = '..' AND len(kept) = 0)
), targets AS (
    SELECT object_key, coalesce(array_to_string(kept, '/'), '') AS resolved_key, access_rules.*,
           CASE WHEN owner_scoped THEN kept[2] END AS target_owner_id
    FROM walk
    LEFT JOIN access_rules ON root = kept[1] AND len(kept) > 1
        AND (NOT owner_scoped OR (len(kept) > 2 AND kept[2] <> ''))
    WHERE len(rest) = 0
)
SELECT request_id, identity_id, resolved_key, resolved_key IS NULL AS escapes,
       targets.rule_id AS target_rule_id, target_owner_id,
       coalesce(reason <> 'unauthenticated' AND (action IN authenticated_actions
                OR (action IN owner_actions AND target_owner_id = identity_id)), false) AS would_allow
FROM decided SEMI JOIN walk USING (object_key) LEFT JOIN targets USING (object_key)
