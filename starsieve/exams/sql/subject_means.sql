-- The mean score of each subject. Means are rounded as decimals, in which halves are exact.
-- uses: exams/exam_facts
SELECT round(avg(COLUMNS(*))::DECIMAL(30, 11), 2)::DOUBLE
FROM (
    SELECT punt_lectura_critica AS lectura_critica, punt_matematicas AS matematicas,
        punt_sociales_ciudadanas AS sociales, punt_c_naturales AS naturales, punt_ingles AS ingles
    FROM exam_facts
)
