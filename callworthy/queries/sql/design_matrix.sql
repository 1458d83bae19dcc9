WITH scaling AS (
    SELECT feature, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM ${numeric_inputs} WHERE split = 'train' GROUP BY feature
)
SELECT client_index, feature_no AS slot_no, feature AS slot, (value - center) / spread AS slot_value
FROM ${numeric_inputs} JOIN scaling USING (feature)
UNION ALL
SELECT client_index, slot_no, feature || '=' || category, 1 FROM ${category_inputs} WHERE code IS NOT NULL
