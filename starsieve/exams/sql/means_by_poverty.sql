-- Mean scores per poverty rate.
-- uses: exams/exam_facts
SELECT pobreza_monetaria_depto,
    round(pobreza_monetaria_depto::DECIMAL(30, 11), 1)::DOUBLE AS pobreza,
    round(avg(COLUMNS(* EXCLUDE (pobreza_monetaria_depto)))::DECIMAL(30, 11), 2)::DOUBLE
FROM (
    SELECT pobreza_monetaria_depto, punt_global AS puntaje_global, punt_matematicas AS matematicas,
        punt_lectura_critica AS lectura_critica, punt_c_naturales AS naturales,
        punt_sociales_ciudadanas AS sociales
    FROM exam_facts
)
GROUP BY pobreza_monetaria_depto
