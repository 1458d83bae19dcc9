WITH cells AS (
    SELECT feature, category, y, count(*) AS n
    FROM (FROM ${gold_features} WHERE split = 'train')
         UNPIVOT (category FOR feature IN (poutcome, job, contact, age_life_stage, contact_channel_trust))
    GROUP BY ALL
)
SELECT feature, category, y, coalesce(n, 0) AS observed, in_category * in_class / total AS expected
FROM (SELECT feature, category, sum(n) AS in_category FROM cells GROUP BY ALL)
JOIN (SELECT feature, y, sum(n) AS in_class FROM cells GROUP BY ALL) USING (feature)
JOIN (SELECT feature, sum(n) AS total FROM cells GROUP BY ALL) USING (feature)
LEFT JOIN cells USING (feature, category, y)
