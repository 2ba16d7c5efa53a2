-- What folding and the spelling maps do to each name column.
-- uses: context/place_keys
WITH name_columns(table_name, column_name) AS (
    SELECT 'place_figures', unnest(['departamento', 'municipio'])
    UNION ALL
    SELECT 'exam_results', unnest([
        'cole_depto_ubicacion', 'cole_mcpio_ubicacion', 'estu_depto_presentacion',
        'estu_mcpio_presentacion', 'estu_depto_reside', 'estu_mcpio_reside'
    ])
), named AS (
    SELECT *, sum(n_rows) OVER (PARTITION BY column_name, key) AS key_rows
    FROM place_keys WHERE spelling <> ''
)
SELECT
    table_name, column_name, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    sum(if(key <> spelling, named.n_rows, 0))::BIGINT AS n_changed,
    count(raw) AS n_raw, count(DISTINCT spelling) AS n_folded, count(DISTINCT key) AS n_keys,
    count(DISTINCT key) FILTER (key_rows > 1) AS n_repeated_keys
FROM name_columns LEFT JOIN named USING (table_name, column_name)
GROUP BY table_name, column_name
