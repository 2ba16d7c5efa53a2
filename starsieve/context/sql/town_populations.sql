-- The towns in directory pages with the population on each town's latest page.
-- uses: context/page_links
WITH slides AS (
    SELECT page_id, generate_subscripts(parts, 1) AS slide_no, unnest(parts) AS slide
    FROM (SELECT *, split(body, 'departamento_slide')[2:] AS parts FROM page_bodies)
    WHERE page_kind = 'town_directory'
), anchors AS (
    SELECT page_id, slide_no, slide, generate_subscripts(found, 1) AS link_no, unnest(found) AS anchor
    FROM (
        SELECT *, regexp_extract_all(
            regexp_extract(slide, '(?is)municipiosDepartamento.*?</ul>'), '(?is)<a\b.*?</a>'
        ) AS found
        FROM slides
    )
), stated AS (
    SELECT url, TRY_CAST(regexp_extract(regexp_replace(
        list_filter(
            regexp_extract_all(body, '(?is)<div class=.col-6 col-md-4 py-4.>.*?</div>'),
            lambda box: box ILIKE '%habitantes%'
        )[1],
        '<[^>]*>|(?i:habitantes)|Población|[.\pZ\t-\r]', '', 'g'
    ), '^\d+$') AS BIGINT) AS poblacion
    FROM page_bodies
    WHERE is_latest
)
SELECT
    anchors.page_id,
    row_number() OVER (PARTITION BY anchors.page_id ORDER BY slide_no, link_no)::INTEGER AS item_no,
    trim(regexp_extract_all(slide, '(?is)<h3>(.*?)</h3>', 1)[1], E' \t\n' || chr(160)) AS departamento,
    trim(regexp_replace(anchor, '<[^>]*>', '', 'g'), E' \t\n' || chr(160)) AS municipio,
    link AS town_url,
    poblacion
FROM anchors
LEFT JOIN page_links ON page_links.page_id = anchors.page_id
    AND address = regexp_extract(anchor, '(?i)href=["'']([^"'']*)', 1)
LEFT JOIN stated ON stated.url = link
