WITH best AS (
    FROM ${classification_metrics} ORDER BY round(pr_auc, 9) DESC NULLS LAST, model_name LIMIT 1
)
SELECT model_name, roc_auc, pr_auc, tuned.threshold AS f1_threshold, tuned.f1_score,
       (n_rows - positives - tuned.calls_made + tuned.conversions)::BIGINT AS true_negatives,
       tuned.calls_made - tuned.conversions AS false_positives,
       (positives - tuned.conversions)::BIGINT AS false_negatives,
       tuned.conversions AS true_positives, tuned.net_value AS f1_net_value,
       roi.threshold AS roi_threshold, roi.net_value AS roi_net_value,
       (SELECT coalesce(string_agg(subgroup, ',' ORDER BY subgroup), '') FROM ${disparity_flags} flags
        WHERE flags.model_name = best.model_name AND audited_column = 'age_life_stage') AS flagged_life_stages
FROM best
JOIN ${threshold_sweep} tuned USING (model_name)
JOIN (FROM ${f1_vs_roi} WHERE strategy = 'ROI-optimal') roi USING (model_name)
ORDER BY tuned.f1_score DESC, grid_no
LIMIT 1
