SELECT owner_id, identity_id, count(*) FILTER (allowed) AS n_allowed, count(*) FILTER (NOT allowed) AS n_denied,
       count(DISTINCT object_key) AS n_keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM decided
WHERE reason <> 'unauthenticated' AND owner_id <> identity_id
GROUP BY ALL
