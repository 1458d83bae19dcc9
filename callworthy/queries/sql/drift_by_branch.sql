WITH deciles AS (
    SELECT branch_id, column_name,
           list_sort(list_distinct([
               sorted[p // 10 + 1] + (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1]) * (p % 10) / 10
               FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]
           ])) AS edges
    FROM (SELECT branch_id, column_name, list(value ORDER BY value) AS sorted FROM ${monitored_values}
          WHERE is_baseline GROUP BY ALL)
), counts AS (
    SELECT branch_id, column_name, (len(edges) + 1)::INT AS n_buckets,
           len([edge FOR edge IN edges IF edge <= value])::INT AS bucket_no,
           count(*) FILTER (is_baseline) AS n_baseline, count(*) FILTER (NOT is_baseline) AS n_current
    FROM ${monitored_values} JOIN deciles USING (branch_id, column_name)
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(n_baseline / sum(n_baseline) OVER whole, 1e-6) AS was,
           greatest(n_current / sum(n_current) OVER whole, 1e-6) AS now
    FROM counts
    WINDOW whole AS (PARTITION BY branch_id, column_name)
)
SELECT branch_id, column_name, sum(n_baseline)::BIGINT AS n_baseline, sum(n_current)::BIGINT AS n_current, n_buckets,
       if(sum(n_current) > 0, sum((now - was) * ln(now / was)), NULL) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'major_shift' END
           AS status
FROM shares
GROUP BY branch_id, column_name, n_buckets
HAVING psi IS NOT NULL
