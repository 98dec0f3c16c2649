WITH steps AS (
    SELECT *, CASE WHEN action = 'write' THEN coalesce(size_bytes, 0) ELSE 0 END AS held,
           held - lag(held, 1, 0) OVER in_order AS growth,
           epoch_us(lead(ts, 1, TIMESTAMP '2025-03-31') OVER in_order)
               - epoch_us(coalesce(ts, TIMESTAMP '2025-03-03')) AS micros
    FROM entries JOIN key_rules USING (object_key)
    WHERE owner_id IS NOT NULL AND (step = 0 OR (ts >= TIMESTAMP '2025-03-03' AND ts < TIMESTAMP '2025-03-31'))
    WINDOW in_order AS (PARTITION BY object_key ORDER BY step)
), balances AS (
    SELECT *, sum(growth) OVER (PARTITION BY owner_id ORDER BY ts NULLS FIRST, request_id) AS balance FROM steps
)
SELECT owner_id, coalesce(sum(held) FILTER (step = 0), 0)::BIGINT AS opening_bytes,
       sum(growth)::BIGINT AS closing_bytes, greatest(opening_bytes, max(balance))::BIGINT AS peak_bytes,
       -- By way of text, which unlike the direct cast gives the nearest double.
       sum(held::HUGEINT * micros)::VARCHAR::DOUBLE / 3600000000 AS byte_hours
FROM balances
GROUP BY owner_id
