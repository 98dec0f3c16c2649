WITH batches AS (
    SELECT DISTINCT received_at::DATE AS batch_date FROM requests
), inventories AS (
    SELECT batch_date, size_bytes
    FROM batches JOIN entries ON step = 0 OR received_at::DATE <= batch_date
    QUALIFY step = max(step) OVER (PARTITION BY batch_date, object_key) AND action = 'write'
), arrivals AS (
    SELECT received_at::DATE AS batch_date, EXISTS (
        FROM entries newer
        WHERE newer.object_key = e.object_key AND newer.step > e.step
          AND newer.received_at::DATE < e.received_at::DATE
    ) AS is_stale
    FROM entries e
)
SELECT batch_date,
       (SELECT count(*) FROM arrivals WHERE batch_date = b.batch_date) AS n_changes,
       (SELECT count(*) FROM arrivals WHERE batch_date = b.batch_date AND is_stale) AS n_stale,
       (SELECT count(*) FROM inventories WHERE batch_date = b.batch_date) AS n_objects,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM inventories WHERE batch_date = b.batch_date) AS size_bytes
FROM batches b
