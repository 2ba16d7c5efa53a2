-- Places listed more than once in a staged file, with the exams that live there.
-- uses: exams/curated_exams
WITH conflicts AS (
    SELECT fuente, departamento, municipio, count(*) AS n_figures, min(row_id) AS first_row_id
    FROM keyed_figures
    WHERE departamento IS NOT NULL AND (fuente <> 'municipios' OR municipio IS NOT NULL)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT conflicts.*, count(estu_consecutivo) AS n_exam_rows,
    count(estu_consecutivo) * (n_figures - 1) AS extra_rows
FROM conflicts
LEFT JOIN curated_exams
    ON estu_depto_reside = departamento AND (municipio IS NULL OR estu_mcpio_reside = municipio)
GROUP BY fuente, departamento, municipio, n_figures, first_row_id
