SELECT row_number() OVER (ORDER BY md5('42:' || prospect_id), prospect_id)::INT AS sample_no,
       * EXCLUDE (branch_id, listed_at)
FROM prospects
QUALIFY sample_no <= 200
