SELECT newer.request_id, newer.object_key, newer.identity_id, older.request_id AS previous_request_id,
       older.identity_id AS previous_identity_id, epoch_us(newer.ts) - epoch_us(older.ts) AS gap_micros,
       EXISTS (
           FROM decided r
           WHERE allowed AND r.action = 'read' AND r.object_key = newer.object_key
             AND r.identity_id = newer.identity_id
             AND (r.ts, r.request_id) > (older.ts, older.request_id)
             AND (r.ts, r.request_id) < (newer.ts, newer.request_id)
       ) AS read_first
FROM entries newer JOIN entries older ON older.object_key = newer.object_key AND older.step = newer.step - 1
WHERE newer.action = 'write' AND older.action = 'write' AND newer.identity_id <> older.identity_id
