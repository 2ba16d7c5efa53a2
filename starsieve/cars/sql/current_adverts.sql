-- The last identified row of each advert, with its price in cents.
-- uses: cars/clean_listings
SELECT *, (TRY_CAST(price_usd::VARCHAR AS DECIMAL(12, 2)) * 100)::HUGEINT AS cents
FROM clean_listings
WHERE listing_id IS NOT NULL AND brand IS NOT NULL AND model IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_id)
