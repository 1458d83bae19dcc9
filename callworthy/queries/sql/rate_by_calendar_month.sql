WITH calendar AS (
    SELECT range::INT AS month_no, lower(strftime(make_date(2000, range, 1), '%b')) AS month FROM range(1, 13)
)
SELECT month_no, month, count(contact_id) AS n_rows, count(*) FILTER (y = 'yes') / nullif(n_rows, 0) AS rate
FROM calendar LEFT JOIN contacts USING (month)
GROUP BY month_no, month
