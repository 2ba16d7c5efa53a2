-- Per period, the exams with each fault and those quarantined and accepted.
-- uses: exams/exam_answers
WITH faults AS (
    SELECT
        period_text,
        punt_global IS NULL AS no_score,
        coalesce(round_even(punt_global, 0) NOT BETWEEN 0 AND 500, false) AS out_of_range,
        regexp_full_match(coalesce(estu_depto_reside, ''), '[\pZ\t-\r\x85]*') AS no_department,
        coalesce(round_even(punt_global, 0) < round_even(punt_matematicas, 0), true) AS below_math
    FROM exam_answers
)
SELECT
    period_text AS periodo, count(*) AS n_rows,
    count(*) FILTER (no_score) AS n_null_score,
    count(*) FILTER (out_of_range) AS n_out_of_range,
    count(*) FILTER (no_department) AS n_no_department,
    count(*) FILTER (below_math) AS n_below_math,
    count(*) FILTER (no_score OR out_of_range OR no_department) AS n_quarantined,
    n_rows - n_quarantined AS n_accepted
FROM faults
GROUP BY period_text
