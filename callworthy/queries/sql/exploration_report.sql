SELECT count(*) AS n_rows, 17 AS n_columns, count(*) FILTER (y = 'yes') AS n_positive,
       n_positive / nullif(n_rows, 0) AS positive_rate,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (contact_id, branch_id) FROM contacts))
           AS duplicate_rows,
       (SELECT sum(null_count) FROM ${column_quality})::BIGINT AS missing_cells,
       (SELECT sum(unknown_count) FROM ${column_quality})::BIGINT AS unknown_cells
FROM contacts
