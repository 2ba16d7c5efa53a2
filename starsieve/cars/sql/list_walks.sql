-- The pages of each price list in the order of their links.
-- uses: cars/offer_cards
WITH RECURSIVE listed AS (
    SELECT url, page_bodies.page_id, link AS next_url,
        (SELECT count(*) FROM offer_cards WHERE page_id = page_bodies.page_id) AS n_cards
    FROM page_bodies
    LEFT JOIN page_links ON page_links.page_id = page_bodies.page_id AND address = regexp_extract(
        regexp_extract(body, '(?i)<a [^>]*m-next[^>]*>'), '(?i)href=["'']([^"'']*)', 1
    )
    WHERE page_kind = 'price_list' AND is_latest
), walk AS (
    SELECT url AS start_url, 1 AS step_no, page_id, next_url, n_cards, n_cards AS cards_so_far
    FROM listed WHERE url LIKE '%pidx=1'
    UNION ALL
    SELECT start_url, step_no + 1, listed.page_id, listed.next_url, listed.n_cards,
        cards_so_far + listed.n_cards
    FROM walk JOIN listed ON listed.url = walk.next_url
    WHERE step_no < 50
)
SELECT *, CASE
    WHEN next_url IS NULL THEN 'last_page'
    WHEN next_url NOT IN (SELECT url FROM listed) THEN 'missing_page'
    WHEN step_no = 50 THEN 'limit'
END AS stop_reason
FROM walk
