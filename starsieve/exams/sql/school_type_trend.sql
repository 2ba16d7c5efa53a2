-- Students and their mean global score per period and type of school.
-- uses: exams/exam_facts
SELECT periodo, cole_naturaleza, count(*) AS n_students,
    round(avg(punt_global)::DECIMAL(30, 11), 2)::DOUBLE AS mean_global
FROM exam_facts
GROUP BY ALL
