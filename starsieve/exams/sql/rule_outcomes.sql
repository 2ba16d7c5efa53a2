-- The outcome of each rule on the curated exams.
-- uses: exams/curated_exams
WITH checks AS (
    SELECT
        punt_global IS NOT NULL AS not_null_punt_global,
        punt_global BETWEEN 0 AND 500 AS range_punt_global_0_500,
        estu_depto_reside IS NOT NULL AS not_null_depto_reside,
        pobreza_monetaria_depto BETWEEN 0 AND 100 AS range_pobreza_0_100,
        idh_depto BETWEEN 0 AND 1 AS range_idh_0_1,
        typeof(periodo) = 'BIGINT' AS type_periodo_int64,
        typeof(estu_pais_reside) = 'VARCHAR' AS type_pais_str,
        coalesce(punt_global >= punt_matematicas, false) AS rule_global_ge_math
    FROM curated_exams
), counted AS (
    SELECT
        rule_name, rule_name SIMILAR TO 'not_null_.*|range_punt_.*' AS critical,
        count(holds) AS n_checked, count(*) FILTER (NOT holds) AS unexpected_count,
        100.0 * unexpected_count / nullif(n_checked, 0) AS unexpected_percent,
        unexpected_count = 0 AS success
    FROM checks UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(*)))
    GROUP BY rule_name
)
SELECT *, bool_and(success OR NOT critical) OVER () AS load_allowed FROM counted
