SELECT column_name,
       CASE WHEN column_name = 'balance' THEN 'double'
            WHEN column_name IN ('age', 'day', 'duration', 'campaign', 'pdays', 'previous') THEN 'int'
            ELSE 'string' END AS data_type,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = 'unknown') AS unknown_count
FROM (SELECT COLUMNS(* EXCLUDE (contact_id, branch_id))::VARCHAR FROM contacts)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
