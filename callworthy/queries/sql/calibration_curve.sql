SELECT model_name, len([k FOR k IN range(1, 10) IF k * 1e-1 < probability])::INT AS bin_no,
       count(*) AS n_rows, avg(probability) AS mean_probability, avg(y) AS positive_share
FROM ${usable_scores}
GROUP BY ALL
