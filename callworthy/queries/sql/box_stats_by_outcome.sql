WITH cells AS (
    SELECT column_name, label AS y, value
    FROM ${raw_numbers}
    WHERE column_name IN ('balance', 'age') AND value IS NOT NULL
), boxes AS (
    SELECT column_name, y, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
)
SELECT boxes.*,
       min(least(value, q1)) FILTER (value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(greatest(value, q3)) FILTER (value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM boxes JOIN cells USING (column_name, y)
GROUP BY ALL
