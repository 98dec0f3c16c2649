WITH cases AS (
    SELECT *, unnest(['read', 'write', 'delete']) AS action
    FROM (SELECT *, unnest((SELECT list(draft_name) FROM sound_drafts)) AS draft_name FROM classified)
), drafted AS (
    SELECT draft_name, object_key, action,
           CASE WHEN bool_or(audience = 'authenticated') THEN 'everyone' ELSE 'owner' END AS reach
    FROM draft_key_grants
    GROUP BY ALL
)
SELECT draft_name, split_part(object_key, '/', 1) AS root, action,
       CASE WHEN action IN authenticated_actions THEN 'everyone'
            WHEN action IN owner_actions THEN 'owner' ELSE 'nobody' END AS reach_before,
       coalesce(reach, 'nobody') AS reach_after,
       count(*) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM cases LEFT JOIN drafted USING (draft_name, object_key, action)
WHERE reach_before <> reach_after
GROUP BY ALL
