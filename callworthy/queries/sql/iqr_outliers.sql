SELECT column_name, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM ${numeric_summary} JOIN ${raw_numbers} USING (column_name)
WHERE column_name IN ('balance', 'campaign')
GROUP BY ALL
