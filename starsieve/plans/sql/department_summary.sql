-- The facts per home department, with figures taken from the fetched pages.
-- uses: context/development_index context/poverty_rates context/town_populations exams/exam_facts
WITH extracted AS (
    SELECT 'index' AS source, page_id, item_no, entidad AS departamento, idh, poblacion
    FROM development_index
    UNION ALL BY NAME
    SELECT 'poverty' AS source, page_id, item_no, departamento, pobreza_2024 FROM poverty_rates
    UNION ALL BY NAME
    SELECT 'towns' AS source, * FROM town_populations
), figures AS (
    SELECT source, idh, pobreza_2024, poblacion,
        coalesce(d.canonical, strip_accents(upper(trim(departamento)))) AS department,
        coalesce(t.canonical, strip_accents(upper(trim(municipio)))) AS town
    FROM extracted
    LEFT JOIN place_aliases AS d
        ON d.place_level = 'depto' AND d.spelling = strip_accents(upper(trim(departamento)))
    LEFT JOIN place_aliases AS t
        ON t.place_level = 'mcpio' AND t.spelling = strip_accents(upper(trim(municipio)))
    QUALIFY row_number() OVER (PARTITION BY source, department, town ORDER BY page_id DESC, item_no) = 1
), students AS (
    SELECT estu_depto_reside AS departamento, punt_global,
        if(estu_depto_reside = 'EXTRANJERO', 0, i.idh) AS idh,
        if(estu_depto_reside = 'EXTRANJERO', 0, p.pobreza_2024) AS pobreza,
        if(estu_depto_reside = 'EXTRANJERO', 0, i.poblacion) AS poblacion,
        if(estu_depto_reside = 'EXTRANJERO', 0, t.poblacion) AS town_population
    FROM exam_facts
    LEFT JOIN figures AS i ON i.source = 'index' AND i.department = estu_depto_reside
    LEFT JOIN figures AS p ON p.source = 'poverty' AND p.department = estu_depto_reside
    LEFT JOIN figures AS t ON t.department = estu_depto_reside AND t.town = estu_mcpio_reside
)
SELECT
    departamento, idh, pobreza, poblacion, count(*) AS n_students,
    count(town_population) AS n_town_matched, count(*) FILTER (punt_global >= 300) AS n_high,
    ((2000000 * n_high + poblacion) // nullif(2 * poblacion, 0)) / 1000 AS rate_per_1000
FROM students
GROUP BY departamento, idh, pobreza, poblacion
