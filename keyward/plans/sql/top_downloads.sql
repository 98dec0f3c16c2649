WITH downloads AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, rule_id, object_key,
           count(DISTINCT identity_id) AS n_readers, count(*) AS n_reads
    FROM decided
    WHERE allowed AND action = 'read' AND NOT ends_with(object_key, '/')
    GROUP BY ALL
)
SELECT week_start, rule_id, (row_number() OVER ranking)::INTEGER AS place, object_key, n_readers, n_reads
FROM downloads
WINDOW ranking AS (PARTITION BY week_start, rule_id ORDER BY n_readers DESC, n_reads DESC, object_key)
QUALIFY place <= 10
