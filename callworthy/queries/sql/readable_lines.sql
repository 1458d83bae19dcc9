-- The typed lines of all acceptable files, with where they came from.
WITH texts AS (
    SELECT file_id, exported_at, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landing_files SEMI JOIN (FROM ${landing_header_check} WHERE accepted) USING (file_id)
), lines AS (
    SELECT *, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS fields
    FROM (SELECT file_id, exported_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
    WHERE line <> ''
), cells AS (
    SELECT file_id, exported_at, line_no, width, field_no,
           nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS text
    FROM (SELECT *, len(fields) AS width, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
          FROM lines)
), named AS (
    SELECT body.*, head.text AS name
    FROM cells body JOIN cells head USING (file_id, width, field_no)
    WHERE head.line_no = 1 AND body.line_no > 1
), unreadable AS (
    SELECT file_id, line_no
    FROM named
    WHERE CASE
        WHEN text IS NULL THEN name = 'contact_id'
        WHEN name IN ('contact_id', 'branch_id')
            THEN NOT regexp_full_match(text, '[+-]?[0-9]+') OR try_cast(text AS BIGINT) IS NULL
        WHEN name IN ('age', 'day', 'duration', 'campaign', 'pdays', 'previous')
            THEN NOT regexp_full_match(text, '[+-]?[0-9]+') OR try_cast(text AS INT) IS NULL
        WHEN name = 'balance'
            THEN NOT regexp_full_match(text, '[-+0-9.eE]+') OR NOT coalesce(isfinite(try_cast(text AS DOUBLE)), false)
    END
)
SELECT file_id, exported_at, line_no,
       max(text) FILTER (name = 'contact_id')::BIGINT AS contact_id,
       max(text) FILTER (name = 'branch_id')::BIGINT AS branch_id,
       max(text) FILTER (name = 'age')::INT AS age,
       max(text) FILTER (name = 'job') AS job,
       max(text) FILTER (name = 'marital') AS marital,
       max(text) FILTER (name = 'education') AS education,
       max(text) FILTER (name = 'default') AS credit_default,
       max(text) FILTER (name = 'balance')::DOUBLE AS balance,
       max(text) FILTER (name = 'housing') AS housing,
       max(text) FILTER (name = 'loan') AS loan,
       max(text) FILTER (name = 'contact') AS contact,
       max(text) FILTER (name = 'day')::INT AS day,
       max(text) FILTER (name = 'month') AS month,
       max(text) FILTER (name = 'duration')::INT AS duration,
       max(text) FILTER (name = 'campaign')::INT AS campaign,
       max(text) FILTER (name = 'pdays')::INT AS pdays,
       max(text) FILTER (name = 'previous')::INT AS previous,
       max(text) FILTER (name = 'poutcome') AS poutcome,
       max(text) FILTER (name = 'y') AS y
FROM named ANTI JOIN unreadable USING (file_id, line_no)
GROUP BY file_id, exported_at, line_no
