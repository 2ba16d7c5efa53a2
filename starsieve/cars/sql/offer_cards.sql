-- Title, price text and link of every offer card.
-- uses: context/page_links
WITH cards AS (
    SELECT page_id, generate_subscripts(found, 1) AS card_no, unnest(found) AS card
    FROM (
        SELECT *, regexp_extract_all(body, '(?is)<article[^>]*listing-card[ "''].*?</article>') AS found
        FROM page_bodies
    )
    WHERE page_kind = 'price_list'
)
SELECT
    cards.page_id, card_no::INTEGER AS card_no,
    trim(regexp_extract(
        regexp_extract_all(card, '(?i)<meta[^>]*itemprop=.name.[^>]*>')[1],
        '(?i)content=["'']([^"'']*)', 1
    ), E' \t\n' || chr(160)) AS title,
    trim(regexp_extract_all(card, '(?is)price-value.>(.*?)</span>', 1)[1], E' \t\n' || chr(160))
        AS price_raw,
    link AS detail_url
FROM cards
LEFT JOIN page_links ON page_links.page_id = cards.page_id
    AND address = regexp_extract(card, '(?i)<a href=["'']([^"'']*)', 1)
