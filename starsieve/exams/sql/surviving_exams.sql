-- The typed exams that cleaning keeps, before their gaps are filled.
-- uses: exams/typed_exams
SELECT *
FROM typed_exams
WHERE COLUMNS(
    '^(periodo|fami_estrato|punt_|percentil_|desemp_|estu_(depto|mcpio|estudiante|genero|nacion|pais))'
) IS NOT NULL AND (
    SELECT least(*COLUMNS(*)) > 0
    FROM (
        SELECT count(COLUMNS('^(cole_bilingue|estu_(dedicacion|horas|i?nse_|grado)|fami_[cnpt])'))
        FROM typed_exams
    )
)
