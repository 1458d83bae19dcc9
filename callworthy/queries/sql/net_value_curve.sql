SELECT model_name, grid_no, threshold, calls_made, conversions, revenue, cost, net_value FROM ${threshold_sweep}
