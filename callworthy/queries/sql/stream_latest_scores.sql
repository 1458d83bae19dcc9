SELECT prospect_id, request_id, subscription_probability, predicted_label
FROM score_requests JOIN ${stream_score_requests} USING (request_id)
WHERE prospect_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY coalesce(sent_at, received_at) DESC, request_id DESC) = 1
