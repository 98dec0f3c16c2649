WITH actual AS (
    FROM entries QUALIFY step = max(step) OVER (PARTITION BY object_key) AND action = 'write'
), clean AS (
    FROM entries ANTI JOIN (FROM known WHERE abuse_label = 1) USING (identity_id)
    QUALIFY step = max(step) OVER (PARTITION BY object_key) AND action = 'write'
)
SELECT object_key,
       CASE WHEN actual.step IS NULL THEN 'restore' WHEN clean.step IS NULL THEN 'remove'
            WHEN clean.size_bytes IS DISTINCT FROM actual.size_bytes
              OR clean.modified_at IS DISTINCT FROM actual.modified_at THEN 'revert' END AS repair,
       clean.size_bytes, clean.modified_at
FROM actual FULL JOIN clean USING (object_key)
WHERE repair IS NOT NULL
