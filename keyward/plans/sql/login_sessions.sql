WITH sessions AS (
    SELECT auth_id, identity_id, ts AS signed_in_at,
           lead(ts) OVER in_order AS ended_at, lead(kind) OVER in_order AS ended_by
    FROM (SELECT DISTINCT * FROM auth_events) JOIN holders ON address = lower(trim(email, ' '))
    WHERE kind IN ('sign_in', 'sign_out')
    WINDOW in_order AS (PARTITION BY identity_id ORDER BY ts, auth_id)
    QUALIFY kind = 'sign_in'
)
SELECT sessions.*, count(request_id) AS n_requests, count(*) FILTER (NOT allowed) AS n_denied,
       coalesce(sum(size_bytes) FILTER (allowed AND action = 'write'), 0)::BIGINT AS bytes_written
FROM sessions
LEFT JOIN decided ON decided.identity_id = sessions.identity_id
    AND ts >= signed_in_at AND ts < coalesce(ended_at, 'infinity')
GROUP BY ALL
