-- The gaps of the cleaned, enriched exams, before and after those abroad get figures of 0.
-- uses: exams/surviving_exams exams/curated_exams
WITH figures AS (
    SELECT * FROM keyed_figures
    QUALIFY row_id = min(row_id) OVER (PARTITION BY fuente, departamento, municipio)
), gaps AS (
    SELECT
        keys.estu_depto_reside IS NOT DISTINCT FROM 'EXTRANJERO' AS abroad,
        keys.cole_depto_ubicacion IS NULL AND kept.cole_depto_ubicacion IS NOT NULL
            AS cole_depto_ubicacion,
        keys.cole_mcpio_ubicacion IS NULL AND kept.cole_mcpio_ubicacion IS NOT NULL
            AS cole_mcpio_ubicacion,
        keys.estu_depto_presentacion IS NULL AS estu_depto_presentacion,
        keys.estu_mcpio_presentacion IS NULL AS estu_mcpio_presentacion,
        keys.estu_depto_reside IS NULL AS estu_depto_reside,
        keys.estu_mcpio_reside IS NULL AS estu_mcpio_reside,
        development.people IS NULL AS poblacion_depto,
        town.people IS NULL AS poblacion_mcpio,
        development.idh IS NULL AS idh_depto,
        poverty.pobreza IS NULL AS pobreza_monetaria_depto
    FROM surviving_exams AS kept
    JOIN (SELECT DISTINCT * FROM curated_exams) AS keys USING (estu_consecutivo)
    LEFT JOIN figures AS development
        ON development.fuente = 'idh' AND development.departamento = keys.estu_depto_reside
    LEFT JOIN figures AS poverty
        ON poverty.fuente = 'pobreza' AND poverty.departamento = keys.estu_depto_reside
    LEFT JOIN figures AS town
        ON town.departamento = keys.estu_depto_reside AND town.municipio = keys.estu_mcpio_reside
)
SELECT
    column_name,
    count(*) FILTER (is_gap) AS n_null_before,
    round_even(10000 * n_null_before / count(*), 0) / 100 AS null_pct_before,
    count(*) FILTER (is_gap AND NOT (abroad AND regexp_matches(column_name, '^(pob|idh)')))
        AS n_null_after,
    round_even(10000 * n_null_after / count(*), 0) / 100 AS null_pct_after
FROM gaps UNPIVOT (is_gap FOR column_name IN (COLUMNS(* EXCLUDE abroad)))
GROUP BY column_name
HAVING n_null_before > 0
