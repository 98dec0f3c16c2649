SELECT folder, nullif(regexp_replace(folder, '[^/]*/$', ''), '') AS parent,
       (len(string_split(folder, '/')) - 1)::INTEGER AS depth,
       count(*) FILTER (child <> '') AS n_objects,
       coalesce(sum(size_bytes) FILTER (child <> ''), 0)::BIGINT AS size_bytes,
       max(modified_at) FILTER (child <> '') AS modified_at,
       count(*) FILTER (child <> '' AND NOT ends_with(child, '/')) AS n_files,
       count(DISTINCT child) FILTER (ends_with(child, '/')) AS n_folders
FROM in_folders
GROUP BY folder
