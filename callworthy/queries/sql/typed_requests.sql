SELECT request_id,
       max(number) FILTER (name = 'age')::INT AS age,
       max(text) FILTER (name = 'job') AS job,
       max(text) FILTER (name = 'marital') AS marital,
       max(text) FILTER (name = 'education') AS education,
       max(text) FILTER (name = 'default') AS credit_default,
       max(number) FILTER (name = 'balance')::DOUBLE AS balance,
       max(text) FILTER (name = 'housing') AS housing,
       max(text) FILTER (name = 'loan') AS loan,
       max(text) FILTER (name = 'contact') AS contact,
       max(number) FILTER (name = 'day')::INT AS day,
       max(text) FILTER (name = 'month') AS month,
       max(number) FILTER (name = 'campaign')::INT AS campaign,
       max(number) FILTER (name = 'pdays')::INT AS pdays,
       max(number) FILTER (name = 'previous')::INT AS previous,
       max(text) FILTER (name = 'poutcome') AS poutcome
FROM ${request_fields} SEMI JOIN (FROM ${validate_requests} WHERE is_valid) USING (request_id)
GROUP BY request_id
