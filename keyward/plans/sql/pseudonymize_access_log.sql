WITH segments AS (
    SELECT object_key, unnest(parts) AS name, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT object_key, string_split(object_key, '/') AS parts FROM requests)
), pads AS (
    SELECT xor(secret, unhex(repeat('36', 64))::BIT)::BLOB AS inner_pad,
           xor(secret, unhex(repeat('5c', 64))::BIT)::BLOB AS outer_pad
    FROM (SELECT unhex(rpad(hex('review-2025'), 128, '0'))::BIT AS secret)
), tokens AS (
    SELECT name,
           sha256((SELECT outer_pad FROM pads) || unhex(sha256((SELECT inner_pad FROM pads) || encode(name))))[:32]
               AS token
    FROM (SELECT name FROM segments UNION SELECT identity_id FROM requests)
), masks AS (
    SELECT object_key,
           string_agg(CASE WHEN name IN ('', '.', '..') OR (place = 1 AND name IN (SELECT root FROM access_rules))
                           THEN name ELSE token END, '/' ORDER BY place) AS masked_key
    FROM segments JOIN tokens USING (name)
    GROUP BY object_key
)
SELECT request_id, ts, token AS identity_token, action, masked_key, size_bytes, allowed
FROM decided LEFT JOIN masks USING (object_key) LEFT JOIN tokens ON name = identity_id
