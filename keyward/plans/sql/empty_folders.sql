SELECT m.object_key, count(*) - 1 AS n_markers_below,
       coalesce('delete' IN authenticated_actions
                OR ('delete' IN owner_actions AND identity_id IS NOT NULL), false) AS deletable
FROM classified m JOIN in_folders below ON folder = m.object_key LEFT JOIN known ON identity_id = owner_id
GROUP BY ALL
HAVING bool_and(ends_with(below.object_key, '/'))
