SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY abs(probability - threshold), contact_id)::INT
           AS closeness_rank,
       contact_id, probability, threshold
FROM ${tuned_scores}
QUALIFY closeness_rank <= 5
