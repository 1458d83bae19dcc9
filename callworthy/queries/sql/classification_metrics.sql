WITH ranked AS (
    SELECT *, sum(y) OVER from_the_top / count(*) OVER from_the_top AS precision_here,
           sum(y) OVER from_the_top - sum(y) OVER (PARTITION BY model_name, probability) / 2 AS positives_ahead
    FROM (SELECT *, (probability >= 0.5)::INT AS called FROM ${usable_scores})
    WINDOW from_the_top AS (PARTITION BY model_name ORDER BY probability DESC)
)
SELECT model_name, count(*) AS n_rows,
       count(*) FILTER (called = 0 AND y = 0) AS true_negatives,
       count(*) FILTER (called = 1 AND y = 0) AS false_positives,
       count(*) FILTER (called = 0 AND y = 1) AS false_negatives,
       count(*) FILTER (called = 1 AND y = 1) AS true_positives,
       avg((called = y)::INT) AS accuracy,
       coalesce(sum(called * y) / nullif(sum(called), 0), 0) AS precision,
       coalesce(sum(called * y) / nullif(sum(y), 0), 0) AS recall,
       coalesce(2 * sum(called * y) / nullif(sum(called + y), 0), 0) AS f1_score,
       sum(positives_ahead) FILTER (y = 0) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
       if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc
FROM ranked
GROUP BY model_name
