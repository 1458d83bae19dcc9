WITH headers AS (
    SELECT file_id,
           regexp_replace(split_part(coalesce(csv_text, ''), chr(10), 1), '^\x{FEFF}|\r$', '', 'g') AS header,
           ['contact_id', 'branch_id', 'age', 'job', 'marital', 'education', 'default', 'balance', 'housing',
            'loan', 'contact', 'day', 'month', 'duration', 'campaign', 'pdays', 'previous', 'poutcome', 'y'] AS required
    FROM landing_files
), named AS (
    SELECT file_id, required,
           [regexp_replace(piece, '^"(.*)"$', '\1') FOR piece IN string_split(header, ';') IF header <> ''] AS names
    FROM headers
)
SELECT file_id,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(names, name)], ','), '')
           AS missing_columns,
       len([name FOR name IN names IF NOT list_contains(required, name)])::INT AS n_extra,
       missing_columns = '' AS accepted
FROM named
