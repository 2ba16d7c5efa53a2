-- The ten exam towns with the best and the ten with the worst mean global score.
-- uses: exams/typed_exams context/place_keys
WITH towns AS (
    SELECT spelling AS municipio, avg(punt_global) AS mean_score, count(*) AS n_students
    FROM typed_exams
    JOIN place_keys ON column_name = 'estu_mcpio_presentacion' AND raw = estu_mcpio_presentacion
    WHERE punt_global IS NOT NULL AND spelling <> ''
    GROUP BY spelling
)
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY sign * mean_score, municipio)::INTEGER
        AS rank_no,
    municipio, mean_score, n_students
FROM (SELECT *, unnest(['top', 'bottom']) AS list_name, unnest([-1, 1]) AS sign FROM towns)
QUALIFY rank_no <= 10
