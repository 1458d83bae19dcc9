SELECT source = 'contact' AS is_baseline, branch_id, listed_at, column_name, value
FROM (FROM ${prepared_records} WHERE source <> 'request')
     UNPIVOT (value FOR column_name IN (age, balance, campaign, previous, days_since_contact,
                                        contact_recency_score, campaign_intensity, seasonal_conversion_prior))
