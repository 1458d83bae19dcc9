-- One row per client and categorical model input, with the category's place among the training values.
WITH cells AS (
    SELECT client_index, split, unnest(range(8)) AS feature_no,
           unnest(['marital', 'contact', 'poutcome', 'housing', 'loan', 'credit_default', 'age_life_stage',
                   'contact_channel_trust']) AS feature,
           unnest([marital, contact, poutcome, housing, loan, credit_default, age_life_stage,
                   contact_channel_trust]) AS category
    FROM ${model_inputs}
), known AS (
    SELECT feature, category,
           (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
           (row_number() OVER (ORDER BY feature_no, category) + 13)::INT AS slot_no
    FROM (SELECT DISTINCT feature_no, feature, category FROM cells WHERE split = 'train' AND category IS NOT NULL)
)
SELECT * FROM cells LEFT JOIN known USING (feature, category)
