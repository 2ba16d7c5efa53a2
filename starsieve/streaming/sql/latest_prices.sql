-- The latest, lowest and highest price of each title and currency on the offer cards.
-- uses: cars/offer_cards
WITH cards AS (
    SELECT lower(title) AS title, if(price_raw ILIKE 'us%', 'USD', 'COP') AS currency, fetched_at,
        page_id, card_no, regexp_replace(price_raw, '\D', '', 'g') AS digits
    FROM offer_cards JOIN scraped_pages USING (page_id)
    WHERE title <> '' AND length(digits) BETWEEN 1 AND 18
)
SELECT
    title, currency,
    first(digits::BIGINT ORDER BY fetched_at DESC, page_id DESC, card_no) AS latest_price,
    max(fetched_at) AS latest_at, min(digits::BIGINT) AS min_price, max(digits::BIGINT) AS max_price,
    count(*) AS n_cards
FROM cards
GROUP BY title, currency
