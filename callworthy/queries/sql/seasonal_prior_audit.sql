SELECT month, count(*) FILTER (split = 'train') AS n_train, avg(y) FILTER (split = 'train') AS train_rate,
       min(seasonal_conversion_prior) AS min_prior, max(seasonal_conversion_prior) AS max_prior,
       count(*) FILTER (split <> 'train') AS n_held_out, avg(y) FILTER (split <> 'train') AS held_out_rate
FROM ${gold_features}
WHERE month IS NOT NULL
GROUP BY month
