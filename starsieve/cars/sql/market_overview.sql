-- Adverts and their means by brand, fuel, transmission, model year and country.
-- uses: cars/brand_ranking cars/price_by_feature cars/mileage_by_year cars/listings_by_country
SELECT * FROM price_by_feature
UNION ALL BY NAME
SELECT 'brand' AS breakdown, brand AS label, total_listings, avg_price_usd FROM brand_ranking
UNION ALL BY NAME
SELECT 'model_year' AS breakdown, model_year::VARCHAR AS label, total_listings, avg_mileage
FROM mileage_by_year
UNION ALL BY NAME
SELECT 'country' AS breakdown, country AS label, total_listings FROM listings_by_country
