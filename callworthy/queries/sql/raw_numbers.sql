-- One row per cell of the numeric raw columns, nulls included, with the row's 0/1 label.
SELECT if(y = 'yes', 1, 0) AS label,
       unnest(['age', 'balance', 'day', 'duration', 'campaign', 'pdays', 'previous', 'y']) AS column_name,
       unnest([age, balance, day, duration, campaign, pdays, previous, label]) AS value
FROM contacts
