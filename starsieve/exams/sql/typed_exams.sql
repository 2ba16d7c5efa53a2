-- The id and the analysis columns of every exam, typed.
-- uses: exams/exam_answers exams/answer_labels
WITH in_digits AS (
    SELECT
        * REPLACE (coalesce(
            MAP {
                'UNO': '1', 'DOS': '2', 'TRES': '3', 'CUATRO': '4', 'CINCO': '5', 'SEIS': '6',
                'SEIS O MAS': '6 O MAS'
            }[fami_cuartoshogar],
            fami_cuartoshogar
        ) AS fami_cuartoshogar),
        (SELECT labels FROM answer_labels) AS labels
    FROM exam_answers
)
SELECT
    estu_consecutivo,
    COLUMNS('^(cole_[^b]|estu_(depto|mcpio|estudiante|genero|nacion|pais)|fami_educacion)'),
    COLUMNS('^(estu_i?nse_|desemp_[^i])'),
    TRY_CAST(round_even(COLUMNS('^(periodo|estu_grado|punt_|percentil_)'), 0) AS BIGINT),
    MAP {'SI': 1, 'S': 1, 'NO': 0, 'N': 0}[COLUMNS('^(cole_bilingue|fami_tiene)')],
    CASE
        WHEN regexp_full_match(fami_estratovivienda, '(ESTRATO[\pZ\t-\r\x85]*)?[1-6]')
            THEN TRY_CAST(right(fami_estratovivienda, 1) AS INTEGER)
        WHEN regexp_full_match(fami_estratovivienda, 'SIN[\pZ\t-\r\x85]*ESTRATO|0') THEN 0
    END AS fami_estratovivienda,
    list_intersect([estu_dedicacioninternet], labels['estu_dedicacioninternet'])[1]
        AS estu_dedicacioninternet,
    list_intersect([estu_dedicacionlecturadiaria], labels['estu_dedicacionlecturadiaria'])[1]
        AS estu_dedicacionlecturadiaria,
    list_intersect([estu_horassemanatrabaja], labels['estu_horassemanatrabaja'])[1]
        AS estu_horassemanatrabaja,
    list_intersect([COLUMNS('^fami_come')], labels['fami_comelechederivados'])[1],
    list_intersect([fami_cuartoshogar], labels['fami_cuartoshogar'])[1] AS fami_cuartoshogar,
    list_intersect([fami_numlibros], labels['fami_numlibros'])[1] AS fami_numlibros,
    list_intersect([fami_personashogar], labels['fami_personashogar'])[1] AS fami_personashogar,
    list_intersect([desemp_ingles], labels['desemp_ingles'])[1] AS desemp_ingles
FROM in_digits
