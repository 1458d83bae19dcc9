WITH cells AS (
    SELECT feature, value, y
    FROM (FROM ${gold_features} WHERE split = 'train')
         UNPIVOT (value FOR feature IN (age, balance, campaign, previous, days_since_contact, contact_recency_score,
                                        campaign_intensity, seasonal_conversion_prior, is_high_season))
), deciles AS (
    SELECT feature, list_unique(sorted) <= 20 AS is_discrete,
           list_sort(list_distinct([
               sorted[p // 10 + 1] + (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1]) * (p % 10) / 10
               FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]
           ])) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells GROUP BY feature)
), counts AS (
    SELECT feature, if(is_discrete, value, len([cut FOR cut IN cuts IF cut <= value])) AS bin, y, count(*) AS n
    FROM cells JOIN deciles USING (feature)
    GROUP BY ALL
), margins AS (
    SELECT *, sum(n) OVER (PARTITION BY feature) AS total, sum(n) OVER (PARTITION BY feature, bin) AS in_bin,
           sum(n) OVER (PARTITION BY feature, y) AS in_class
    FROM counts
)
SELECT feature, sum(n)::BIGINT AS n_rows, count(DISTINCT bin)::INT AS n_bins,
       sum(n / total * ln(n * total / (in_bin * in_class))) AS mutual_information
FROM margins
GROUP BY feature
