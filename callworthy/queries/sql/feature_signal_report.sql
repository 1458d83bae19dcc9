SELECT *, row_number() OVER (PARTITION BY measure ORDER BY round(strength, 9) DESC NULLS LAST, feature)::INT
           AS strength_rank
FROM (
    SELECT feature, 'mutual_information' AS measure, n_rows, mutual_information AS strength
    FROM ${mutual_information_binned}
    UNION ALL
    SELECT feature, 'cramers_v', n_rows, cramers_v FROM ${cramers_v}
)
