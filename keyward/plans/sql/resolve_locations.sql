SELECT identity_id, location_no, prefix FROM locations
