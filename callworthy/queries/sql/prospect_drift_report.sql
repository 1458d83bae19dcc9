WITH shares AS (
    SELECT *, greatest(n_baseline / sum(n_baseline) OVER whole, 1e-6) AS was,
           greatest(n_current / sum(n_current) OVER whole, 1e-6) AS now
    FROM ${drift_buckets}
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, count(*)::INT AS n_buckets,
       if(sum(n_current) > 0, sum((now - was) * ln(now / was)), NULL) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'major_shift' END
           AS status,
       row_number() OVER (ORDER BY round(psi, 9) DESC NULLS LAST, column_name)::INT AS drift_rank
FROM shares
GROUP BY column_name
