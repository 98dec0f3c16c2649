WITH levels AS (
    SELECT identity_id, ts,
           count(*) OVER (PARTITION BY identity_id ORDER BY ts RANGE INTERVAL 5 MINUTES PRECEDING) AS level
    FROM decided
    WHERE NOT allowed AND identity_id IS NOT NULL
)
SELECT identity_id, max(level) AS peak_denials, first(ts ORDER BY level DESC, ts) AS peak_at,
       min(ts) FILTER (level >= 10) AS first_alert_at, count(*) AS n_denied
FROM levels
GROUP BY ALL
HAVING peak_denials >= 10
