SELECT model_name, strategy, threshold, calls_made, conversions, revenue, cost, net_value
FROM (SELECT *, unnest(['F1-optimal', 'ROI-optimal']) AS strategy, unnest([f1_score, net_value]) AS merit
      FROM ${threshold_sweep})
QUALIFY row_number() OVER (PARTITION BY model_name, strategy ORDER BY merit DESC, grid_no) = 1
