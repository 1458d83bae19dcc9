SELECT model_name, audited_column, subgroup, n_clients, recall,
       max(recall) FILTER (is_overall) OVER (PARTITION BY model_name, audited_column) AS overall_recall,
       overall_recall - recall AS gap_vs_overall
FROM ${subgroup_metrics}
QUALIFY NOT is_overall AND recall < overall_recall - 1e-1
