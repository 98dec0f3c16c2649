WITH aged AS (
    SELECT *, epoch_us((SELECT max(ts) FROM requests)) - epoch_us(modified_at) AS age_micros FROM classified
)
SELECT object_key, rule_id, owner_id, size_bytes, (age_micros // 86400000000)::INTEGER AS age_days
FROM aged ANTI JOIN (FROM decided WHERE allowed) USING (object_key)
WHERE NOT ends_with(object_key, '/') AND age_days >= 90
