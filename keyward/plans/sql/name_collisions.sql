SELECT object_key, lower(nfc_normalize(object_key)) AS folded_key,
       count(*) OVER (PARTITION BY folded_key) - 1 AS n_twins, folded_folder IS NOT NULL AS shadows_folder
FROM objects
LEFT JOIN (SELECT DISTINCT lower(nfc_normalize(folder)) AS folded_folder FROM in_folders)
    ON folded_folder = lower(nfc_normalize(object_key)) || '/'
WHERE NOT ends_with(object_key, '/')
QUALIFY n_twins > 0 OR shadows_folder
