WITH train AS (
    FROM ${numeric_inputs} WHERE split = 'train'
), quartiles AS (
    SELECT feature, list_distinct(quantile_cont(value, [0.25, 0.5, 0.75])) AS cuts FROM train GROUP BY feature
), bins AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < value])::INT AS bin_no, NULL AS category, count(*) AS n_rows,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev_pop(value) AS std_dev
    FROM train JOIN quartiles USING (feature)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT feature, code AS bin_no, category, count(*) AS n_rows
    FROM ${category_inputs}
    WHERE split = 'train' AND category IS NOT NULL
    GROUP BY ALL
)
SELECT feature, bin_no, category, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY feature) AS share,
       min_value, max_value, mean, std_dev
FROM bins
