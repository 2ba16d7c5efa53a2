-- One price and currency per title, from its first usable offer.
WITH offers AS (
    SELECT offer_id, regexp_replace(price_raw, '\D', '', 'g') AS digits, lower(regexp_replace(
        COLUMNS('title|price_raw'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ))
    FROM new_car_prices
)
SELECT title, offer_id, digits::BIGINT AS price_clean,
    if(price_raw LIKE 'us%', 'USD', 'COP') AS currency, count(*) OVER same_title AS n_offers
FROM offers
WHERE title <> '' AND length(digits) BETWEEN 1 AND 18
WINDOW same_title AS (PARTITION BY title)
QUALIFY offer_id = min(offer_id) OVER same_title
