SELECT i.identity_id, nullif(lower(trim(i.email, ' ')), '') AS address,
       CASE WHEN known.identity_id IS NULL THEN 'rejected' WHEN h.identity_id IS NULL THEN 'no_address'
            WHEN h.identity_id <> i.identity_id THEN 'superseded' ELSE 'holder' END AS status,
       h.identity_id AS holder_id
FROM (SELECT DISTINCT * FROM identities) i
LEFT JOIN known USING (identity_id)
LEFT JOIN holders h ON h.address = lower(trim(known.email, ' '))
