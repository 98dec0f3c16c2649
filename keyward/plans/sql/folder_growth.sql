WITH positions AS (
    SELECT *, unnest(generate_series(1, length(object_key) - 1)) AS slash
    FROM (SELECT *, false AS is_new FROM objects UNION ALL SELECT *, true FROM objects_relisted)
)
SELECT object_key[:slash] AS folder,
       count(*) FILTER (NOT is_new) AS old_objects, count(*) FILTER (is_new) AS new_objects,
       coalesce(sum(size_bytes) FILTER (NOT is_new), 0)::BIGINT AS old_bytes,
       coalesce(sum(size_bytes) FILTER (is_new), 0)::BIGINT AS new_bytes
FROM positions
WHERE object_key[slash] = '/'
GROUP BY folder
HAVING old_objects <> new_objects OR old_bytes <> new_bytes
