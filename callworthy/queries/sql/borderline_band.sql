SELECT model_name, contact_id, probability, threshold,
       row_number() OVER (PARTITION BY model_name ORDER BY contact_id) <= 5 AS is_example
FROM ${tuned_scores}
WHERE abs(probability - threshold) <= 5e-2
