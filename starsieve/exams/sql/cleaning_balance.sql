-- The columns and rows that cleaning removes.
-- uses: exams/surviving_exams
SELECT
    84 AS cols_before, 53 AS cols_after, 100.0 * (84 - 53) / 84 AS cols_removed_pct, *,
    rows_before - rows_after AS rows_removed,
    100.0 * (rows_before - rows_after) / nullif(rows_before, 0) AS rows_removed_pct
FROM (
    SELECT
        (SELECT count(*) FROM exam_results) AS rows_before,
        (SELECT count(*) FROM typed_exams WHERE COLUMNS(*) IS NOT NULL) AS rows_complete,
        (SELECT count(*) FROM surviving_exams) AS rows_after
)
