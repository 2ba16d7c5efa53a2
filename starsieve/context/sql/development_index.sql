-- The three-cell rows of each page's first index table.
-- uses: context/page_bodies
WITH tables AS (
    SELECT page_id, list_filter(list_transform(
        regexp_extract_all(
            regexp_extract(body, '(?is)<table[^>]*\bwikitable\b.*?</table>'), '(?is)<tr.*?</tr>'
        ),
        lambda tr: list_transform(
            regexp_extract_all(tr, '(?is)<td.*?</td>'),
            lambda td: trim(regexp_replace(td, '<[^>]*>', '', 'g'), E' \t\n' || chr(160))
        )
    ), lambda cells: len(cells) = 3) AS full_rows
    FROM page_bodies
    WHERE page_kind = 'hdi_table'
)
SELECT page_id, item_no::INTEGER AS item_no, cells[1] AS entidad,
    TRY_CAST(regexp_extract(replace(cells[2], ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS idh,
    TRY_CAST(regexp_extract(translate(cells[3], ' ' || chr(160), ''), '^\d+$') AS BIGINT) AS poblacion
FROM (
    SELECT page_id, generate_subscripts(full_rows, 1) AS item_no, unnest(full_rows) AS cells
    FROM tables
)
