WITH cells AS (
    FROM (SELECT row_number() OVER () AS row_no, age, balance, campaign, pdays, previous, day FROM contacts)
         UNPIVOT INCLUDE NULLS (value FOR name IN (age, balance, campaign, pdays, previous, day))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b USING (row_no)
GROUP BY ALL
