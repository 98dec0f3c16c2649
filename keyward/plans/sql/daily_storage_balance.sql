WITH days AS (
    SELECT rule_id, unnest((SELECT generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY) FROM requests))::DATE
           AS log_date
    FROM access_rules
), steps AS (
    SELECT *, coalesce(lag(action) OVER in_order = 'write', false) AS was_present, lead(ts) OVER in_order AS until
    FROM entries JOIN key_rules USING (object_key)
    WINDOW in_order AS (PARTITION BY object_key ORDER BY step)
), daily AS (
    SELECT *, ts::DATE = log_date AS is_today,
           action = 'write' AND (step = 0 OR ts::DATE <= log_date)
               AND (until IS NULL OR until::DATE > log_date) AS is_stored
    FROM days LEFT JOIN steps USING (rule_id)
)
SELECT rule_id, log_date,
       count(*) FILTER (is_today AND action = 'write' AND NOT was_present) AS n_created,
       count(*) FILTER (is_today AND action = 'write' AND was_present) AS n_replaced,
       count(*) FILTER (is_today AND action = 'delete' AND was_present) AS n_deleted,
       count(*) FILTER (is_stored) AS n_objects,
       coalesce(sum(size_bytes) FILTER (is_stored), 0)::BIGINT AS size_bytes
FROM daily
GROUP BY ALL
