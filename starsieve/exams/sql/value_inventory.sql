-- Every raw value of the analysis columns with its frequency.
-- uses: exams/typed_exams
WITH analysed AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (estu_consecutivo))) FROM typed_exams)
    ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT column_name, raw_value, count(*) AS n_rows
FROM exam_results UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
WHERE column_name IN (SELECT column_name FROM analysed)
GROUP BY ALL
