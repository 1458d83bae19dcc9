SELECT *
FROM ${usable_scores}
JOIN (SELECT model_name, threshold FROM ${f1_threshold} WHERE min_recall_pct = 0) USING (model_name)
