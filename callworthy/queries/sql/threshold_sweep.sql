-- Every model's scores tried at every threshold.
SELECT model_name, grid_no, threshold, sum(y) AS positives,
       count(*) FILTER (probability >= threshold) AS calls_made,
       count(*) FILTER (probability >= threshold AND y = 1) AS conversions,
       120e0 * conversions AS revenue, 8e0 * calls_made AS cost, revenue - cost AS net_value,
       coalesce(2 * conversions / nullif(calls_made + positives, 0), 0) AS f1_score,
       coalesce(conversions / nullif(calls_made, 0), 0) AS precision,
       coalesce(conversions / nullif(positives, 0), 0) AS recall
FROM (SELECT *, unnest(range(99))::INT AS grid_no, grid_no * 1e-2 + 1e-2 AS threshold FROM ${usable_scores})
GROUP BY model_name, grid_no, threshold
