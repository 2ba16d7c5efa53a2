-- Adverts per country of origin of the brand.
-- uses: cars/current_adverts cars/brand_countries
SELECT country, count(*) AS total_listings
FROM current_adverts LEFT JOIN brand_countries USING (brand)
GROUP BY country
