SELECT rule_id, root, count(*) AS n_objects, count(DISTINCT owner_id) AS n_owners,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, count(*) - count(classified.size_bytes) AS n_unsized,
       max(modified_at) AS modified_at
FROM classified LEFT JOIN access_rules USING (rule_id)
GROUP BY ALL
