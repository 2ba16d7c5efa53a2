-- Brands by number of adverts, with their mean price.
-- uses: cars/current_adverts
SELECT brand, count(*) AS total_listings,
    (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) * 0.01)
        ::DECIMAL(12, 2) AS avg_price_usd,
    row_number() OVER (ORDER BY total_listings DESC, brand)::INTEGER AS rank_no
FROM current_adverts
GROUP BY brand
