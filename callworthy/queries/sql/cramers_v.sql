WITH shapes AS (
    SELECT feature, sum(observed)::BIGINT AS n_rows, count(DISTINCT category) AS r, count(DISTINCT y) AS c,
           (r - 1) * (c - 1) AS dof
    FROM ${label_crosstab}
    GROUP BY feature
)
SELECT feature, n_rows, dof,
       if(dof = 0, 0, sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected)) AS chi2,
       if(dof = 0, NULL, sqrt(chi2 / (n_rows * (least(r, c) - 1)))) AS cramers_v
FROM ${label_crosstab} JOIN shapes USING (feature)
GROUP BY feature, n_rows, dof, r, c
