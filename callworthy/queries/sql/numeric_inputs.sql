-- One row per client and numeric model input, numbered in slot order.
SELECT client_index, split, y, unnest(range(14))::INT AS feature_no,
       unnest(['age', 'balance', 'day', 'campaign', 'previous', 'was_previously_contacted', 'days_since_contact',
               'contact_recency_score', 'campaign_intensity', 'seasonal_conversion_prior', 'is_high_season',
               'job_freq', 'education_freq', 'month_freq']) AS feature,
       unnest([age, balance, day, campaign, previous, was_previously_contacted, days_since_contact,
               contact_recency_score, campaign_intensity, seasonal_conversion_prior, is_high_season,
               job_freq, education_freq, month_freq]) AS value
FROM ${model_inputs}
