SELECT request_id, identity_id, reason <> 'unauthenticated' AS is_authenticated FROM decided_rows
