-- Each brand's last mention under a country heading.
-- uses: context/page_bodies
WITH sections AS (
    SELECT page_id, generate_subscripts(found, 1) AS heading_no, unnest(found) AS section
    FROM (
        SELECT *, regexp_split_to_array(
            regexp_replace(body, '(?is)<div>.*?</div>', '', 'g'), '(?i)<h3>'
        )[2:] AS found
        FROM page_bodies
    )
    WHERE page_kind = 'brand_list'
), lists AS (
    SELECT *, first_value(regexp_extract_all(section, '(?is)<ul>.*?</ul>')[1] IGNORE NULLS) OVER (
        PARTITION BY page_id ORDER BY heading_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS items
    FROM sections
), mentions AS (
    SELECT page_id, heading_no, lower(trim(
        regexp_replace(COLUMNS('brand|country'), '<[^>]*>', '', 'g'), E' \t\n' || chr(160)
    ))
    FROM (
        SELECT *, regexp_extract(section, '(?is)^(.*?)</h3>', 1) AS country,
            unnest(regexp_split_to_array(items, '(?i)<li>')[2:]) AS brand
        FROM lists
    )
)
SELECT brand, arg_max(country, (page_id, heading_no)) AS country, max(page_id) AS page_id,
    count(*) AS n_mentions
FROM mentions
WHERE brand <> ''
GROUP BY brand
