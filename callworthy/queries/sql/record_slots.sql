-- Each prepared record's value for every slot that the stored models read.
WITH known AS (
    SELECT source, id, slot, value
    FROM ${prepared_records} UNPIVOT INCLUDE NULLS (value FOR slot IN (
        age, balance, day, campaign, previous, was_previously_contacted, days_since_contact,
        contact_recency_score, campaign_intensity, seasonal_conversion_prior, is_high_season,
        job_freq, education_freq, month_freq))
    UNION ALL
    SELECT source, id, name || '=' || category, 1
    FROM ${prepared_records} UNPIVOT (category FOR name IN (
        marital, contact, poutcome, housing, loan, credit_default, age_life_stage, contact_channel_trust))
), wanted AS (
    SELECT source, id,
           unnest(ARRAY(SELECT slot FROM champion_trees WHERE NOT is_leaf UNION SELECT slot FROM challenger_weights))
               AS slot
    FROM ${prepared_records}
)
SELECT source, id, slot,
       CASE WHEN slot = 'intercept' THEN 1 WHEN contains(slot, '=') THEN coalesce(value, 0) ELSE value END AS value
FROM wanted LEFT JOIN known USING (source, id, slot)
