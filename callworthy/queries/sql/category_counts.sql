SELECT column_name, category, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS count_rank
FROM (SELECT job, education, month, contact, if(y = 'yes', '1', '0') AS y FROM contacts)
     UNPIVOT (category FOR column_name IN (job, education, month, contact, y))
GROUP BY column_name, category
