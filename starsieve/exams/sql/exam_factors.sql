-- Every exam's fifteen factors as text, and its results.
-- uses: exams/typed_exams context/place_keys
WITH possessions AS (
    SELECT DISTINCT
        estu_consecutivo,
        MAP {'SI': 1, 'S': 1, 'NO': 0, 'N': 0}[translate(upper(regexp_replace(
            COLUMNS('^fami_tiene(serviciotv|consola|moto)'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )), 'ÁÉÍÓÚ', 'AEIOU')]
    FROM exam_results
)
SELECT
    COLUMNS(
        '^(cole_(naturaleza|area|bilingue)|fami_(estrato|numlibros|personas|tiene)|'
        'estu_(dedicacion|horas))'
    )::VARCHAR,
    key AS estu_depto_reside,
    COLUMNS('^(punt_|percentil_global)')
FROM typed_exams
JOIN possessions USING (estu_consecutivo)
LEFT JOIN place_keys ON column_name = 'estu_depto_reside' AND raw = typed_exams.estu_depto_reside
