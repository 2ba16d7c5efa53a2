-- Every exam with its numbers read and its answers in upper case, trimmed, without acute accents.
SELECT
    estu_consecutivo,
    cole_area_ubicacion, cole_calendario, cole_caracter, cole_depto_ubicacion, cole_genero,
    cole_jornada, cole_mcpio_ubicacion, cole_naturaleza, estu_depto_presentacion,
    estu_depto_reside, estu_estudiante, estu_genero, estu_mcpio_presentacion, estu_mcpio_reside,
    estu_nacionalidad, estu_pais_reside, fami_educacionmadre, fami_educacionpadre,
    periodo AS period_text,
    estu_cod_reside_mcpio AS town_code,
    TRY_CAST(regexp_extract(
        COLUMNS('^(periodo|estu_grado|punt_|percentil_|estu_i?nse_|desemp_[^i])'),
        '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+))[\pZ\t-\r\x85]*$', 1
    ) AS DOUBLE),
    translate(upper(regexp_replace(
        COLUMNS(
            '^(cole_bilingue|desemp_ingles|estu_dedicacion|estu_horas|fami_come|fami_cuartos|'
            'fami_estrato|fami_numlibros|fami_personas|fami_tienecomputador|fami_tieneinternet)'
        ),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )), 'ÁÉÍÓÚ', 'AEIOU')
FROM exam_results
