WITH replayed AS (
    SELECT *, EXISTS (
        FROM draft_key_grants g
        WHERE g.draft_name = r.draft_name AND g.object_key = r.object_key AND g.action = r.action
          AND (audience = 'authenticated' OR second_folder = r.identity_id)
    ) AS allowed_after
    FROM (SELECT *, unnest((SELECT list(draft_name) FROM sound_drafts)) AS draft_name FROM decided) r
    WHERE reason <> 'unauthenticated'
)
SELECT draft_name, identity_id, action, count(*) FILTER (allowed) AS n_lost,
       count(*) FILTER (allowed_after) AS n_gained, count(DISTINCT object_key) AS n_keys, min(ts) AS first_ts
FROM replayed
WHERE allowed <> allowed_after
GROUP BY ALL
