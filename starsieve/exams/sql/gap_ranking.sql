-- The columns with nulls after typing, and how many were null before.
-- uses: exams/typed_exams
WITH typed AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM typed_exams)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null
), raw AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM exam_results)
    ON COLUMNS(*) INTO NAME column_name VALUE n_raw_null
)
SELECT
    column_name, n_null, n_raw_null,
    100.0 * n_null / (SELECT count(*) FROM exam_results) AS null_pct,
    row_number() OVER (ORDER BY n_null DESC, column_name)::INTEGER AS rank_no
FROM typed JOIN raw USING (column_name)
WHERE n_null > 0
