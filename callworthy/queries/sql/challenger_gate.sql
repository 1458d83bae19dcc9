WITH scores AS (
    SELECT if(y = 'yes', 1, 0) AS y, unnest(['champion', 'challenger']) AS model_role,
           round(unnest([subscription_probability, challenger_probability]), 9) AS probability
    FROM ${scored_records}
    WHERE source = 'contact' AND challenger_probability IS NOT NULL
), ranked AS (
    SELECT *, sum(y) OVER from_the_top / count(*) OVER from_the_top AS precision_here,
           sum(y) OVER from_the_top - sum(y) OVER (PARTITION BY model_role, probability) / 2 AS positives_ahead
    FROM scores
    WINDOW from_the_top AS (PARTITION BY model_role ORDER BY probability DESC)
), judged AS (
    SELECT model_role, count(*) AS n_rows,
           sum(positives_ahead) FILTER (y = 0) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
           if(min(y) = 0, avg(precision_here) FILTER (y = 1), NULL) AS pr_auc
    FROM ranked
    GROUP BY model_role
)
SELECT *, coalesce((SELECT roc_auc FROM judged WHERE model_role = 'challenger')
                   >= (SELECT roc_auc FROM judged WHERE model_role = 'champion') - 1e-2, false) AS passed
FROM judged
