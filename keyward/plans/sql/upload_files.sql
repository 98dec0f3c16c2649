SELECT object_key,
       CASE WHEN ('write' IN authenticated_actions
                  OR ('write' IN owner_actions AND owner_id = 'id-1')) IS NOT TRUE THEN 'denied'
            WHEN objects.object_key IS NULL THEN 'created' ELSE 'replaced' END AS outcome,
       CASE WHEN outcome <> 'denied' THEN octet_length(body) END AS size_bytes,
       CASE WHEN outcome = 'replaced' THEN objects.size_bytes END AS previous_size_bytes
FROM object_bodies LEFT JOIN key_rules USING (object_key) LEFT JOIN objects USING (object_key)
