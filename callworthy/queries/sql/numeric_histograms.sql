WITH layout AS (
    SELECT column_name, min_value, max_value - min_value AS span,
           if(span = 0, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / nullif(2 * (q3 - q1), 0))))::BIGINT AS n_bins
    FROM ${numeric_summary}
    WHERE column_name IN ('age', 'balance', 'campaign', 'pdays', 'previous') AND n > 0
)
SELECT column_name, least(floor((value - min_value) * n_bins / nullif(span, 0)), n_bins - 1)::BIGINT AS bin_no, n_bins,
       min_value + bin_no * span / n_bins AS lower_edge, min_value + (bin_no + 1) * span / n_bins AS upper_edge,
       count(*) AS n_rows
FROM ${raw_numbers} JOIN layout USING (column_name)
WHERE value IS NOT NULL
GROUP BY ALL
