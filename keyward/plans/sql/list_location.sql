SELECT prefix, child AS name, ends_with(child, '/') AS is_folder, count(*) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, max(modified_at) AS modified_at
FROM caller_locations JOIN in_folders ON folder = prefix SEMI JOIN caller_readable USING (object_key)
WHERE child <> ''
GROUP BY ALL
