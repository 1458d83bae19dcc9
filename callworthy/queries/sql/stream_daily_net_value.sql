SELECT model_name, scored_at::DATE AS score_date,
       count(*) FILTER (probability < 32e-2 AND y = 0) AS true_negatives,
       count(*) FILTER (probability >= 32e-2 AND y = 0) AS false_positives,
       count(*) FILTER (probability < 32e-2 AND y = 1) AS false_negatives,
       count(*) FILTER (probability >= 32e-2 AND y = 1) AS true_positives,
       120e0 * true_positives - 8 * (true_positives + false_positives) AS net_value
FROM ${usable_scores}
GROUP BY model_name, score_date
