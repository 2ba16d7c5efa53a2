-- The six standing reports as one row per report row and measure.
-- uses: exams/subject_means exams/means_by_development exams/means_by_poverty
-- uses: exams/means_by_background exams/department_rates exams/town_rates
SELECT 'exam_subject_means' AS report_name, NULL::VARCHAR AS key_text, NULL::DOUBLE AS key_number, *
FROM subject_means UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(*)))
UNION ALL
SELECT 'exam_scores_by_hdi', NULL, *
FROM means_by_development UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE idh_depto)))
UNION ALL
SELECT 'exam_scores_by_poverty', NULL, *
FROM means_by_poverty
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE pobreza_monetaria_depto)))
UNION ALL
SELECT 'exam_scores_by_background', *
FROM means_by_background
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (breakdown, level_value))))
UNION ALL
SELECT 'exam_department_high_rate', departamento, NULL, name, value
FROM department_rates UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE departamento)))
UNION ALL
SELECT 'exam_town_high_rate', *
FROM town_rates UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (municipio, poblacion))))
