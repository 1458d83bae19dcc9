SELECT request_id, count(reason) = 0 AS is_valid,
       if(is_malformed, 'body:malformed', coalesce(string_agg(name || ':' || reason, ',' ORDER BY field_no), ''))
           AS errors
FROM ${request_fields}
GROUP BY request_id, is_malformed
