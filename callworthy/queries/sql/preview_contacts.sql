SELECT DISTINCT * FROM contacts ORDER BY contact_id LIMIT 5
