SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (y = 'yes') AS n_positive,
       n_positive / n_rows AS rate,
       row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, category) AS rate_rank
FROM contacts UNPIVOT (category FOR column_name IN (job, education, month))
GROUP BY column_name, category
