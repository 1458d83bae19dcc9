SELECT client_index, y,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY y)) AS balanced_weight,
       if(y = 0, 1, sum(1 - y) OVER () / sum(y) OVER ()) AS boosting_weight
FROM ${model_inputs}
WHERE split = 'train'
