SELECT private.object_key, private.owner_id, count(*) AS n_open_copies, min(open.object_key) AS first_open_key
FROM classified private JOIN classified open USING (content_tag, size_bytes)
WHERE size_bytes > 0 AND private.owner_id IS NOT NULL
  AND 'read' NOT IN private.authenticated_actions AND 'read' IN open.authenticated_actions
GROUP BY ALL
