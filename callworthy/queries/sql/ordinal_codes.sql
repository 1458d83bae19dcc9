SELECT client_index,
       coalesce(max(code) FILTER (feature = 'marital'), -1) AS marital_code,
       coalesce(max(code) FILTER (feature = 'contact'), -1) AS contact_code,
       coalesce(max(code) FILTER (feature = 'poutcome'), -1) AS poutcome_code,
       coalesce(max(code) FILTER (feature = 'housing'), -1) AS housing_code,
       coalesce(max(code) FILTER (feature = 'loan'), -1) AS loan_code,
       coalesce(max(code) FILTER (feature = 'credit_default'), -1) AS credit_default_code,
       coalesce(max(code) FILTER (feature = 'age_life_stage'), -1) AS age_life_stage_code,
       coalesce(max(code) FILTER (feature = 'contact_channel_trust'), -1) AS contact_channel_trust_code
FROM ${category_inputs}
GROUP BY client_index
