WITH effective AS (
    SELECT *, coalesce(lag(op) OVER steps <> 'delete', false) AS was_present
    FROM record_entries
    WINDOW steps AS (PARTITION BY record_id ORDER BY step)
    QUALIFY CASE WHEN op = 'delete' THEN was_present
                 ELSE NOT was_present OR content IS DISTINCT FROM lag(content) OVER steps END
)
SELECT record_id, count(*) FILTER (op <> 'delete') OVER remaining AS version_no, content, change_id,
       ts AS valid_from, lead(ts) OVER remaining AS valid_to, lead(op) OVER remaining AS ended_by
FROM effective
WINDOW remaining AS (PARTITION BY record_id ORDER BY step)
QUALIFY op <> 'delete'
