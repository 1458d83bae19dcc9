SELECT DISTINCT contact_id, y AS raw_y, CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y,
       coalesce(y IN ('yes', 'no'), false) AS is_valid
FROM contacts
