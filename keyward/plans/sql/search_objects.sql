SELECT object_key, row_number() OVER (ORDER BY modified_at DESC NULLS LAST, object_key) AS result_no,
       location_no, string_split(object_key, '/')[-1] AS file_name, size_bytes, modified_at
FROM caller_readable JOIN caller_locations ON starts_with(object_key, prefix)
WHERE regexp_matches(file_name, '[Rr][Ee][Pp][Oo][Rr][Tt]')
