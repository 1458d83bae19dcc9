SELECT client_index, y,
       ((row_number() OVER (PARTITION BY y ORDER BY md5('fold:' || client_index), client_index) - 1) % 5)::INT AS fold
FROM ${model_inputs}
WHERE split = 'train'
