-- Mean subject scores per development index.
-- uses: exams/exam_facts
SELECT idh_depto, round(idh_depto::DECIMAL(30, 11), 3)::DOUBLE AS idh,
    round(avg(COLUMNS(* EXCLUDE (idh_depto)))::DECIMAL(30, 11), 2)::DOUBLE
FROM (
    SELECT idh_depto, punt_matematicas AS matematicas, punt_lectura_critica AS lectura_critica,
        punt_c_naturales AS naturales, punt_sociales_ciudadanas AS sociales
    FROM exam_facts
)
GROUP BY idh_depto
