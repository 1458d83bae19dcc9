SELECT model_name, row_number() OVER from_the_top AS point_no, probability AS threshold,
       (sum(sum(y)) OVER from_the_top)::BIGINT AS true_positives,
       (sum(sum(1 - y)) OVER from_the_top)::BIGINT AS false_positives,
       true_positives / (true_positives + false_positives) AS precision,
       true_positives / nullif(sum(sum(y)) OVER (PARTITION BY model_name), 0) AS recall,
       false_positives / nullif(sum(sum(1 - y)) OVER (PARTITION BY model_name), 0) AS false_positive_rate
FROM ${usable_scores}
GROUP BY model_name, probability
WINDOW from_the_top AS (PARTITION BY model_name ORDER BY probability DESC)
