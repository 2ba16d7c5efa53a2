-- The staged figures with place keys and numeric populations.
-- uses: context/place_keys
SELECT
    row_id, fuente, department.key AS departamento,
    if(fuente = 'municipios', town.key, NULL) AS municipio,
    if(isnan(idh), NULL, idh) AS idh,
    if(isnan(pobreza_2024), NULL, pobreza_2024) AS pobreza,
    TRY_CAST(regexp_extract(
        replace(replace(poblacion, 'Población', ''), '.', ''),
        '^[\pZ\t-\r\x85]*(\d+)[\pZ\t-\r\x85]*$', 1
    ) AS BIGINT) AS people
FROM place_figures
LEFT JOIN place_keys AS department
    ON department.column_name = 'departamento' AND department.raw = departamento
LEFT JOIN place_keys AS town ON town.column_name = 'municipio' AND town.raw = municipio
