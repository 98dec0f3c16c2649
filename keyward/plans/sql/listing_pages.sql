WITH children AS (
    SELECT folder, child, (row_number() OVER (PARTITION BY folder ORDER BY child) + 99) // 100 AS page_no
    FROM (SELECT DISTINCT folder, child FROM in_folders WHERE child <> '')
)
SELECT folder, page_no, min(child) AS first_name, max(child) AS last_name, count(*)::INTEGER AS n_entries,
       page_no = max(page_no) OVER (PARTITION BY folder) AS is_last
FROM children
GROUP BY folder, page_no
