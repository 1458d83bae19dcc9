SELECT min(contact_id) AS first_contact_id, count(*) AS n_rows, count(DISTINCT contact_id) AS n_ids
FROM contacts
GROUP BY age, job, marital, education, credit_default, balance, housing, loan, contact, day, month,
         duration, campaign, pdays, previous, poutcome, y
HAVING n_rows > 1
