-- How many exams find each figure of their residence.
-- uses: exams/curated_exams
SELECT
    figure_name, count(*) AS n_rows, count(*) FILTER (abroad) AS n_foreign,
    count(figure) FILTER (NOT abroad) AS n_matched,
    count(*) FILTER (NOT abroad AND figure IS NULL) AS n_missing,
    100.0 * n_matched / n_rows AS match_pct
FROM (
    SELECT COLUMNS('^(idh|pobreza|poblacion)_')::DOUBLE,
        estu_depto_reside IS NOT DISTINCT FROM 'EXTRANJERO' AS abroad
    FROM curated_exams
) UNPIVOT INCLUDE NULLS (figure FOR figure_name IN (COLUMNS(* EXCLUDE (abroad))))
GROUP BY figure_name
