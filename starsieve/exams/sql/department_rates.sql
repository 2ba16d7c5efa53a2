-- High performers per 1000 inhabitants of each department.
-- uses: exams/exam_facts
SELECT
    estu_depto_reside AS departamento,
    round(idh_depto::DECIMAL(30, 11), 3)::DOUBLE AS idh,
    round(pobreza_monetaria_depto::DECIMAL(30, 11), 2)::DOUBLE AS pobreza,
    poblacion_depto AS poblacion,
    count(*) AS n_students,
    count(*) FILTER (punt_global >= 300) AS n_high,
    ((2000000 * n_high + poblacion) // nullif(2 * poblacion, 0)) / 1000 AS rate_per_1000
FROM exam_facts
GROUP BY estu_depto_reside, idh_depto, pobreza_monetaria_depto, poblacion_depto
