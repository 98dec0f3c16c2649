WITH rights AS (
    SELECT rule_id, action, count(DISTINCT identity_id) FILTER (allowed) AS n_users
    FROM (SELECT DISTINCT rule_id, unnest(authenticated_actions || owner_actions) AS action FROM access_rules)
    LEFT JOIN decided USING (rule_id, action)
    GROUP BY ALL
)
SELECT *
FROM (SELECT identity_id, unnest((SELECT list(r) FROM rights r), recursive := true) FROM known)
ANTI JOIN (FROM decided WHERE allowed) USING (identity_id, rule_id, action)
