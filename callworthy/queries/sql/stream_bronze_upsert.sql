WITH latest AS (
    SELECT * EXCLUDE (file_id, exported_at, line_no), file_id
    FROM ${readable_lines}
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT DISTINCT * FROM contacts ANTI JOIN latest USING (contact_id)
