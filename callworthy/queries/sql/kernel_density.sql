WITH grid AS (
    SELECT column_name, point_no, min_value + point_no * (max_value - min_value) / 199 AS x,
           std_dev * pow(n, -0.2) AS bandwidth
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM ${numeric_summary})
    WHERE column_name IN ('age', 'balance', 'campaign', 'pdays', 'previous') AND min_value < max_value
), curve AS (
    SELECT grid.*, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN ${raw_numbers} USING (column_name)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curve
