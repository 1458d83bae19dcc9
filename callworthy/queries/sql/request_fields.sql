-- One row per distinct request and expected field, with the field's text and what is wrong with it.
WITH bodies AS (
    SELECT DISTINCT request_id, if(json_type(if(json_valid(body), body, NULL)) = 'OBJECT', body, NULL) AS object
    FROM score_requests
), members AS (
    SELECT request_id, key AS name, type, value ->> '$' AS text
    FROM bodies, json_each(object)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
), expected AS (
    SELECT request_id, object IS NULL AS is_malformed, unnest(names) AS name, generate_subscripts(names, 1) AS field_no
    FROM (SELECT *, ['age', 'job', 'marital', 'education', 'default', 'balance', 'housing', 'loan', 'contact', 'day',
                     'month', 'campaign', 'pdays', 'previous', 'poutcome'] AS names FROM bodies)
)
SELECT request_id, is_malformed, field_no, name, text,
       if(regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'), try_cast(text AS DOUBLE), NULL)
           AS number,
       CASE
           WHEN type IS NULL OR type = 'NULL' THEN 'missing'
           WHEN name = 'balance' THEN if(isfinite(number), NULL, 'type')
           WHEN name NOT IN ('age', 'day', 'campaign', 'pdays', 'previous') THEN if(type = 'VARCHAR', NULL, 'type')
           WHEN number IS NULL OR number <> floor(number) OR number NOT BETWEEN -2147483648 AND 2147483647 THEN 'type'
           WHEN name = 'age' AND number NOT BETWEEN 18 AND 100 OR name = 'day' AND number NOT BETWEEN 1 AND 31
                OR name = 'campaign' AND number < 1 OR name = 'previous' AND number < 0 THEN 'range'
       END AS reason
FROM expected LEFT JOIN members USING (request_id, name)
