WITH counts AS (
    SELECT date_trunc('week', listed_at)::DATE AS week_start, column_name, bucket_no, n_baseline,
           count(*) FILTER (coalesce(value >= lower_edge, true) AND coalesce(value < upper_edge, true)) AS n_current
    FROM ${monitored_values} JOIN ${drift_buckets} USING (column_name)
    WHERE listed_at IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(n_baseline / sum(n_baseline) OVER whole, 1e-6) AS was,
           greatest(n_current / sum(n_current) OVER whole, 1e-6) AS now
    FROM counts
    WINDOW whole AS (PARTITION BY week_start, column_name)
)
SELECT week_start, column_name, sum(n_current)::BIGINT AS n_current,
       if(sum(n_current) > 0, sum((now - was) * ln(now / was)), NULL) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'major_shift' END
           AS status,
       bool_or(psi >= 0.25) OVER (PARTITION BY week_start) AS drift_detected
FROM shares
GROUP BY week_start, column_name
