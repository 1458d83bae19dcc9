-- Prospects, distinct contacts and valid requests with their model inputs, from the stored lookups.
WITH records AS (
    SELECT 'prospect' AS source, prospect_id AS id, * FROM prospects
    UNION ALL BY NAME
    SELECT DISTINCT 'contact' AS source, contact_id AS id, * FROM contacts
    UNION ALL BY NAME
    SELECT 'request' AS source, request_id AS id, * FROM ${typed_requests}
), with_history AS (
    SELECT *,
           if(pdays = -1, 0, 1) AS was_previously_contacted,
           if(pdays = -1, 0, pdays) AS days_since_contact
    FROM records
), rates AS (
    SELECT category AS month, lookup_value AS rate FROM stored_lookups WHERE lookup_name = 'seasonal_conversion_prior'
)
SELECT with_history.*,
       was_previously_contacted / (1 + days_since_contact::DOUBLE) / if(poutcome = 'success', 1, 2)
           AS contact_recency_score,
       campaign / if(campaign::DOUBLE + previous = 0, 1, campaign::DOUBLE + previous) AS campaign_intensity,
       CASE WHEN age < 30 THEN 'young_adult' WHEN age < 45 THEN 'family_formation'
            WHEN age < 60 THEN 'pre_retirement' WHEN age >= 60 THEN 'retired' END AS age_life_stage,
       coalesce(rate, (SELECT avg(rate) FROM rates)) AS seasonal_conversion_prior,
       if(month IN ('mar', 'sep', 'oct', 'dec'), 1, 0) AS is_high_season,
       concat_ws('_', contact, poutcome) AS contact_channel_trust,
       coalesce((SELECT lookup_value FROM stored_lookups WHERE lookup_name = 'job_freq' AND category = job), 0)
           AS job_freq,
       coalesce((SELECT lookup_value FROM stored_lookups WHERE lookup_name = 'education_freq' AND category = education),
                0) AS education_freq,
       coalesce((SELECT lookup_value FROM stored_lookups WHERE lookup_name = 'month_freq' AND category = month), 0)
           AS month_freq
FROM with_history LEFT JOIN rates USING (month)
