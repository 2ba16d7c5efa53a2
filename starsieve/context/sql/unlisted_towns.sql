-- Home towns that the population file lacks, with the nearest listed name.
-- uses: exams/curated_exams
WITH listed AS (
    SELECT DISTINCT departamento, municipio FROM keyed_figures WHERE municipio IS NOT NULL
), homes AS (
    SELECT estu_depto_reside AS departamento, estu_mcpio_reside AS municipio, count(*) AS n_rows
    FROM curated_exams
    WHERE estu_depto_reside <> 'EXTRANJERO' AND estu_mcpio_reside IS NOT NULL
    GROUP BY ALL
), unlisted AS (
    FROM homes ANTI JOIN listed USING (departamento, municipio)
)
SELECT unlisted.*, listed.municipio AS nearest,
    levenshtein(unlisted.municipio, listed.municipio)::INTEGER AS distance
FROM unlisted LEFT JOIN listed USING (departamento)
QUALIFY row_number() OVER (PARTITION BY departamento, unlisted.municipio ORDER BY distance, nearest) = 1
