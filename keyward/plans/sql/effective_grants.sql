SELECT object_key, 'authenticated' AS audience, NULL AS grantee_id, unnest(authenticated_actions) AS action
FROM classified
UNION
SELECT object_key, 'owner', owner_id, unnest(owner_actions) FROM classified
