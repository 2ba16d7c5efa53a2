-- The values of each score over all periods, and of the global score within each period.
-- uses: exams/exam_answers
SELECT score_name, 'all' AS periodo, round_even(score, 0) AS value
FROM exam_answers UNPIVOT (score FOR score_name IN (COLUMNS('^punt_')))
UNION ALL
SELECT 'punt_global', period_text, round_even(punt_global, 0)
FROM exam_answers
WHERE punt_global IS NOT NULL
