-- Adverts and their mean price per fuel and per transmission.
-- uses: cars/current_adverts
SELECT breakdown, label, count(*) AS total_listings,
    (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) * 0.01)
        ::DECIMAL(12, 2) AS avg_price_usd
FROM current_adverts UNPIVOT INCLUDE NULLS (label FOR breakdown IN (fuel, transmission))
GROUP BY ALL
