WITH shares AS (FROM ${fit_serving_lookups})
SELECT client_index, split, y,
       marital, contact, poutcome, housing, loan, credit_default, age_life_stage, contact_channel_trust,
       coalesce((SELECT lookup_value FROM shares WHERE lookup_name = 'job_freq' AND category = job), 0)
           AS job_freq,
       coalesce((SELECT lookup_value FROM shares WHERE lookup_name = 'education_freq' AND category = education), 0)
           AS education_freq,
       coalesce((SELECT lookup_value FROM shares WHERE lookup_name = 'month_freq' AND category = month), 0)
           AS month_freq,
       age, balance, day, campaign, previous, was_previously_contacted, days_since_contact,
       contact_recency_score, campaign_intensity, seasonal_conversion_prior, is_high_season
FROM ${gold_features}
WHERE balance + age + day + campaign + previous + days_since_contact IS NOT NULL
