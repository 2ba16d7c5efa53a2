-- The categories of the ordered columns, numbered from 0, with their frequencies.
-- uses: exams/typed_exams
WITH lists AS (
    SELECT unnest(map_keys(labels)) AS column_name, unnest(map_values(labels)) AS list
    FROM answer_labels
), declared AS (
    SELECT column_name, generate_subscripts(list, 1) - 1 AS code, unnest(list) AS label FROM lists
), answers AS (
    SELECT column_name, label, count(*) AS n_rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_exams) UNPIVOT (label FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), levels AS (
    SELECT column_name, level_value, count(*) AS n_rows
    FROM typed_exams UNPIVOT (level_value FOR column_name IN (COLUMNS('^(estu_nse_|desemp_[^i])')))
    GROUP BY ALL
)
SELECT column_name, code::INTEGER AS code, label, NULL::DOUBLE AS level_value,
    coalesce(n_rows, 0) AS n_rows
FROM declared LEFT JOIN answers USING (column_name, label)
UNION ALL
SELECT 'fami_estratovivienda', stratum::INTEGER, NULL, stratum, count(fami_estratovivienda)
FROM range(7) AS strata(stratum) LEFT JOIN typed_exams ON fami_estratovivienda = stratum
GROUP BY stratum
UNION ALL
SELECT column_name, (rank() OVER (PARTITION BY column_name ORDER BY level_value) - 1)::INTEGER,
    NULL, level_value, n_rows
FROM levels
