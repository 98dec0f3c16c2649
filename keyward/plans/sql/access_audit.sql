SELECT rule_id, action, reason, allowed, count(*) AS n_requests, count(DISTINCT identity_id) AS n_callers
FROM decided
GROUP BY ALL
