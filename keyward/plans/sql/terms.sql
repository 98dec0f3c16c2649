WITH known AS (
    SELECT DISTINCT * FROM identities WHERE identity_id <> '' AND NOT contains(identity_id, '/')
), holders AS (
    SELECT lower(trim(email, ' ')) AS address, identity_id
    FROM known
    WHERE address <> ''
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY created_at DESC, identity_id DESC) = 1
), locations AS (
    SELECT identity_id, location_no,
           root || '/' || CASE WHEN per_identity THEN identity_id || '/' ELSE '' END AS prefix
    FROM (SELECT identity_id, unnest((SELECT list(t) FROM location_templates t), recursive := true) FROM known)
), caller_locations AS (
    SELECT location_no, root || CASE WHEN per_identity THEN '/id-1/' ELSE '/' END AS prefix FROM location_templates
), plain_keys AS (
    SELECT object_key, regexp_extract(object_key, '^([^/]+)/', 1) AS root,
           nullif(regexp_extract(object_key, '^[^/]+/([^/]+)/', 1), '') AS second_folder
    FROM (SELECT object_key FROM objects UNION SELECT object_key FROM requests
          UNION SELECT object_key FROM object_bodies)
    WHERE NOT list_has_any(string_split(object_key, '/'), ['.', '..'])
), key_rules AS (
    SELECT object_key, rule_id, CASE WHEN owner_scoped THEN second_folder END AS owner_id,
           authenticated_actions, owner_actions
    FROM plain_keys JOIN access_rules USING (root)
    WHERE NOT owner_scoped OR second_folder IS NOT NULL
), classified AS (
    SELECT * FROM objects LEFT JOIN key_rules USING (object_key)
), caller_readable AS (
    SELECT * FROM classified
    WHERE 'read' IN authenticated_actions OR ('read' IN owner_actions AND owner_id = 'id-1')
), decided_rows AS (
    SELECT requests.*, rule_id, owner_id,
           CASE WHEN known.identity_id IS NULL THEN 'unauthenticated'
                WHEN rule_id IS NULL THEN 'no_rule'
                WHEN action IN authenticated_actions THEN 'granted_authenticated'
                WHEN action IN owner_actions AND owner_id = requests.identity_id THEN 'granted_owner'
                WHEN action IN owner_actions THEN 'not_owner'
                ELSE 'action_not_granted' END AS reason,
           starts_with(reason, 'granted') AS allowed
    FROM requests LEFT JOIN key_rules USING (object_key) LEFT JOIN known USING (identity_id)
), decided AS (
    SELECT DISTINCT * FROM decided_rows
), changes AS (
    SELECT * FROM decided WHERE allowed AND action <> 'read'
), entries AS (
    SELECT object_key, 'write' AS action, size_bytes, modified_at, 0 AS step FROM objects
    UNION ALL BY NAME
    SELECT object_key, action, size_bytes, ts AS modified_at, ts, request_id, identity_id, received_at,
           row_number() OVER (PARTITION BY object_key ORDER BY ts, request_id) AS step
    FROM changes
), record_entries AS (
    SELECT record_id, 'create' AS op, content, 0 AS step FROM records
    UNION ALL BY NAME
    SELECT record_id, op, content, ts, change_id,
           row_number() OVER (PARTITION BY record_id ORDER BY ts, change_id) AS step
    FROM (SELECT DISTINCT * FROM record_changes)
    WHERE identity_id IS NULL AND op IN ('create', 'update', 'delete') AND record_id IS NOT NULL
), in_folders AS (
    SELECT *, object_key[:slash] AS folder, regexp_extract(object_key[slash + 1:], '^[^/]*/?') AS child
    FROM (SELECT *, unnest(generate_series(1, length(object_key))) AS slash FROM objects)
    WHERE object_key[slash] = '/'
), draft_patterns AS (
    SELECT *, ends_with(path_pattern, '/{entity_id}/*') AS owner_scoped,
           CASE WHEN regexp_full_match(path_pattern, '[^/*{}]+/(\{entity_id\}/)?\*')
                 AND split_part(path_pattern, '/', 1) NOT IN ('.', '..')
                THEN split_part(path_pattern, '/', 1) END AS root
    FROM draft_rules
), draft_grants AS (
    SELECT entry_id, draft_name, root, owner_scoped, unnest(grant_list, max_depth := 2) FROM draft_patterns
), draft_entries AS (
    SELECT *, CASE WHEN root IS NULL THEN 'bad_pattern'
                   WHEN coalesce(len(grant_list), 0) = 0 OR entry_id IN (
                       SELECT entry_id FROM draft_grants
                       WHERE ((audience = 'authenticated' OR (audience = 'owner' AND owner_scoped))
                              AND len(actions) > 0 AND list_count(actions) = len(actions)
                              AND list_has_all(['read', 'write', 'delete'], actions)) IS NOT TRUE
                   ) THEN 'bad_grant'
                   WHEN count(*) OVER (PARTITION BY draft_name, root) > 1 THEN 'duplicate_root' END AS problem
    FROM draft_patterns
), sound_drafts AS (
    SELECT draft_name FROM draft_entries GROUP BY ALL HAVING count(problem) = 0
), draft_key_grants AS (
    SELECT draft_name, object_key, second_folder, audience, unnest(actions) AS action
    FROM draft_grants JOIN plain_keys USING (root)
    WHERE NOT owner_scoped OR second_folder IS NOT NULL
)
