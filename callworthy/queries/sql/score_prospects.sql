SELECT prospect_id, subscription_probability, (subscription_probability >= 32e-2)::INT AS predicted_label,
       challenger_probability
FROM ${scored_records}
WHERE source = 'prospect'
