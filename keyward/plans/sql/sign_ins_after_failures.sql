WITH attempts AS (
    SELECT auth_id, ts, kind, lower(trim(email, ' ')) AS address, row_number() OVER (ORDER BY ts, auth_id) AS step
    FROM (SELECT DISTINCT * FROM auth_events)
    WHERE address <> ''
)
SELECT s.auth_id, s.address, s.ts, count(*) AS n_failures, min(f.ts) AS first_failure_at
FROM (FROM attempts WHERE kind = 'sign_in_failed') f
ASOF JOIN (FROM attempts WHERE kind = 'sign_in') s ON s.address = f.address AND s.step > f.step
GROUP BY ALL
HAVING n_failures >= 5
