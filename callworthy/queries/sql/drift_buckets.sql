WITH deciles AS (
    SELECT column_name,
           list_sort(list_distinct([
               sorted[p // 10 + 1] + (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1]) * (p % 10) / 10
               FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]
           ])) AS edges
    FROM (SELECT column_name, list(value ORDER BY value) AS sorted FROM ${monitored_values}
          WHERE is_baseline GROUP BY ALL)
), counts AS (
    SELECT column_name, (len(edges) + 1)::INT AS n_buckets,
           len([edge FOR edge IN edges IF edge <= value])::INT AS bucket_no,
           count(*) FILTER (is_baseline) AS n_baseline, count(*) FILTER (NOT is_baseline) AS n_current
    FROM ${monitored_values} JOIN deciles USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bucket_no, edges[bucket_no] AS lower_edge, edges[bucket_no + 1] AS upper_edge,
       coalesce(n_baseline, 0) AS n_baseline, coalesce(n_current, 0) AS n_current
FROM (SELECT *, unnest(range(len(edges) + 1))::INT AS bucket_no FROM deciles)
LEFT JOIN counts USING (column_name, bucket_no)
