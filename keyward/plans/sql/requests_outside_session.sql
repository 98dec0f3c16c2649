WITH logins AS (
    SELECT identity_id, ts, auth_id, kind
    FROM auth_events JOIN holders ON address = lower(trim(email, ' '))
    WHERE kind IN ('sign_in', 'sign_out')
    QUALIFY row_number() OVER (PARTITION BY identity_id, ts ORDER BY auth_id DESC) = 1
)
SELECT request_id, r.identity_id, r.ts, CASE WHEN kind IS NULL THEN 'no_sign_in' ELSE 'signed_out' END AS cause,
       auth_id, l.ts AS signed_out_at
FROM decided r ASOF LEFT JOIN logins l ON l.identity_id = r.identity_id AND l.ts <= r.ts
WHERE reason <> 'unauthenticated' AND kind IS DISTINCT FROM 'sign_in'
