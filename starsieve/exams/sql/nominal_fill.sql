-- School labels, parents' education and grade with their gaps filled.
-- uses: exams/typed_exams
SELECT
    estu_consecutivo,
    coalesce(COLUMNS('^cole_[^b]'), 'DESCONOCIDO'),
    coalesce(translate(upper(regexp_replace(
        COLUMNS('^fami_educacion'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )), 'ÁÉÍÓÚ', 'AEIOU'), 'DESCONOCIDO'),
    coalesce(estu_grado, (
        SELECT estu_grado FROM typed_exams WHERE estu_grado IS NOT NULL
        GROUP BY estu_grado ORDER BY count(*) DESC, estu_grado LIMIT 1
    )) AS estu_grado
FROM typed_exams
