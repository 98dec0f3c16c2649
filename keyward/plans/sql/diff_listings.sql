WITH differences AS (
    SELECT object_key, o.size_bytes AS old_size_bytes, n.size_bytes AS new_size_bytes,
           CASE WHEN o.object_key IS NULL THEN 'added' WHEN n.object_key IS NULL THEN 'removed'
                ELSE 'changed' END AS difference,
           coalesce(o.content_tag, n.content_tag) AS tag, coalesce(o.size_bytes, n.size_bytes) AS size
    FROM objects o FULL JOIN objects_relisted n USING (object_key)
    WHERE difference <> 'changed' OR o.size_bytes IS DISTINCT FROM n.size_bytes
       OR o.modified_at IS DISTINCT FROM n.modified_at OR o.content_tag IS DISTINCT FROM n.content_tag
), couples AS (
    FROM differences WHERE difference <> 'changed' AND size > 0
    QUALIFY count(*) OVER (PARTITION BY tag, size) = 2
), moves AS (
    SELECT a.object_key, b.object_key AS moved_key
    FROM couples a JOIN couples b USING (tag, size)
    WHERE a.difference <> b.difference
)
SELECT object_key, difference, old_size_bytes, new_size_bytes, moved_key
FROM differences LEFT JOIN moves USING (object_key)
