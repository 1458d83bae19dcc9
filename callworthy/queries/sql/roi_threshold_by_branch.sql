WITH tried AS (
    SELECT *, unnest(range(99)) * 1e-2 + 1e-2 AS threshold
    FROM ${usable_scores} JOIN (SELECT DISTINCT contact_id, branch_id FROM contacts) USING (contact_id)
    WHERE branch_id IS NOT NULL
)
SELECT model_name, branch_id, count(*) AS n_rows, threshold,
       count(*) FILTER (probability >= threshold) AS calls_made,
       count(*) FILTER (probability >= threshold AND y = 1) AS conversions,
       120e0 * conversions - 8 * calls_made AS net_value
FROM tried
GROUP BY model_name, branch_id, threshold
QUALIFY row_number() OVER (PARTITION BY model_name, branch_id ORDER BY net_value DESC, threshold) = 1
