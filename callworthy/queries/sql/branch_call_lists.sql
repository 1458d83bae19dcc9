SELECT branch_id, row_number() OVER (PARTITION BY branch_id ORDER BY score DESC, prospect_id)::INT AS call_rank,
       prospect_id, score AS subscription_probability
FROM (SELECT prospect_id, round(subscription_probability, 9) AS score FROM ${score_prospects})
JOIN prospects USING (prospect_id)
WHERE branch_id IS NOT NULL AND score >= 32e-2
QUALIFY call_rank <= 50
