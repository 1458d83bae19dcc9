SELECT prospect_id, marital, contact, poutcome, housing, loan, credit_default, age_life_stage, contact_channel_trust,
       job_freq, education_freq, month_freq,
       age, balance, day, campaign, previous, was_previously_contacted, days_since_contact,
       contact_recency_score, campaign_intensity, seasonal_conversion_prior, is_high_season
FROM ${prepared_records}
WHERE source = 'prospect'
