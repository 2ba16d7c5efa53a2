-- The predictors of the imputation models, with medians in their gaps.
-- uses: exams/typed_exams
WITH predictors AS (
    SELECT estu_consecutivo, COLUMNS('^(percentil_|punt_|estu_grado)')::DOUBLE,
        fami_estratovivienda::DOUBLE AS fami_estrato_num
    FROM typed_exams
)
SELECT estu_consecutivo, coalesce(
    COLUMNS(* EXCLUDE (estu_consecutivo)), median(COLUMNS(* EXCLUDE (estu_consecutivo))) OVER (), 0
)
FROM predictors
