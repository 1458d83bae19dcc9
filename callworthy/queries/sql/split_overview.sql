SELECT split, count(*) AS n_rows, avg(y) AS positive_rate,
       count(*) FILTER (client_index NOT IN (SELECT client_index FROM ${model_inputs})) AS n_incomplete
FROM ${gold_features}
GROUP BY split
