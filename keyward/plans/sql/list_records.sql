SELECT 'guest' AS audience, record_id, content FROM records
