SELECT entry_id, draft_name, problem, draft_name IN (FROM sound_drafts) AS deployed,
       CASE WHEN draft_name IN (FROM sound_drafts) THEN (
           SELECT count(*) FROM objects JOIN plain_keys k USING (object_key)
           WHERE k.root = e.root AND (NOT e.owner_scoped OR second_folder IS NOT NULL)
       ) END AS n_objects
FROM draft_entries e
