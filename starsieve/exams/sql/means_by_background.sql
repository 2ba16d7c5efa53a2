-- Mean global score and percentile per stratum and per socioeconomic level.
-- uses: exams/exam_facts
SELECT breakdown, level_value, count(*) AS n_students,
    round(avg(punt_global)::DECIMAL(30, 11), 2)::DOUBLE AS promedio_global,
    round(avg(percentil_global)::DECIMAL(30, 11), 2)::DOUBLE AS promedio_percentil
FROM (
    SELECT punt_global, percentil_global, fami_estratovivienda::DOUBLE AS estrato,
        estu_nse_individual AS nse
    FROM exam_facts
) UNPIVOT INCLUDE NULLS (level_value FOR breakdown IN (estrato, nse))
GROUP BY ALL
