-- The nulls in every column of the applications. NaN counts as null.
SELECT column_name, count(*) AS n_rows, n_rows - count(value) AS n_null,
    100.0 * n_null / n_rows AS null_pct
FROM (
    SELECT
        COLUMNS(lambda name: name NOT LIKE '%_score')::VARCHAR,
        nullif(COLUMNS('_score$')::VARCHAR, 'nan')
    FROM candidates
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
