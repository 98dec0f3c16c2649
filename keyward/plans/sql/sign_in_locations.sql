SELECT auth_id, ts, identity_id, coalesce(prefixes, []) AS prefixes
FROM (SELECT DISTINCT * FROM auth_events WHERE kind = 'sign_in')
LEFT JOIN holders ON address = lower(trim(email, ' '))
LEFT JOIN (SELECT identity_id, list(prefix ORDER BY location_no) AS prefixes FROM locations GROUP BY ALL)
    USING (identity_id)
