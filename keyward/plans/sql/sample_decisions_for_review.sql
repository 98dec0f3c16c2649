SELECT request_id, rule_id, reason, count(*) OVER (PARTITION BY rule_id, reason) AS n_in_stratum,
       n_in_stratum / least(n_in_stratum, 25) AS weight
FROM decided
QUALIFY row_number() OVER (PARTITION BY rule_id, reason ORDER BY sha256(request_id::VARCHAR)) <= 25
