SELECT coalesce(sent_at, received_at)::DATE AS request_date, count(*) AS n_requests,
       count(*) - count(predicted_label) AS n_rejected, count(*) FILTER (predicted_label = 'yes') AS n_yes,
       avg(subscription_probability) AS mean_probability
FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN ${stream_score_requests} USING (request_id)
GROUP BY request_date
