-- Plausible rates of high performers per town, with the mean socioeconomic level.
-- uses: exams/exam_facts
SELECT
    estu_mcpio_reside AS municipio,
    poblacion_mcpio AS poblacion,
    round(avg(estu_nse_individual)::DECIMAL(30, 11), 2)::DOUBLE AS nse_promedio,
    count(*) AS n_students,
    count(*) FILTER (punt_global >= 300) AS n_high,
    ((2000000 * n_high + poblacion) // nullif(2 * poblacion, 0)) / 1000 AS rate_per_1000
FROM exam_facts
GROUP BY estu_mcpio_reside, poblacion_mcpio
HAVING rate_per_1000 < 50
