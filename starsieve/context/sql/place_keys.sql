-- Every raw place name in the exams and the figures, with its folded form and its key.
WITH names AS (
    SELECT 'exam_results' AS table_name, column_name, raw
    FROM exam_results UNPIVOT (raw FOR column_name IN (COLUMNS('^(cole|estu)_(depto|mcpio)_')))
    UNION ALL
    SELECT 'place_figures', column_name, raw
    FROM place_figures UNPIVOT (raw FOR column_name IN (departamento, municipio))
), folded AS (
    SELECT
        table_name, column_name, raw, count(*) AS n_rows,
        if(column_name LIKE '%dep%', 'depto', 'mcpio') AS place_level,
        strip_accents(upper(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')))
            AS spelling
    FROM names
    GROUP BY table_name, column_name, raw
)
SELECT folded.*, nullif(coalesce(canonical, spelling), '') AS key
FROM folded LEFT JOIN place_aliases USING (place_level, spelling)
