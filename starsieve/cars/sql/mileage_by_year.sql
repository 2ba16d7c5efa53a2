-- Adverts and their mean mileage per model year.
-- uses: cars/current_adverts
SELECT model_year, count(*) AS total_listings, round(avg(mileage_km))::BIGINT AS avg_mileage
FROM current_adverts
GROUP BY model_year
