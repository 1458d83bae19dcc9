WITH train AS (SELECT y, job, education, month FROM ${gold_features} WHERE split = 'train')
SELECT 'seasonal_conversion_prior' AS lookup_name, month AS category, avg(y) AS lookup_value
FROM train WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT name || '_freq', category, count(*) / sum(count(*)) OVER (PARTITION BY name)
FROM train UNPIVOT (category FOR name IN (job, education, month))
GROUP BY name, category
