SELECT request_id, subscription_probability, 5e-1 AS decision_threshold_used,
       if(subscription_probability >= 0.5, 'yes', 'no') AS predicted_label
FROM ${scored_records}
WHERE source = 'request'
