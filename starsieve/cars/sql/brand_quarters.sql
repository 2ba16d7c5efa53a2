-- Dated adverts per brand and quarter.
-- uses: cars/current_adverts
SELECT brand, year(listing_date)::INTEGER AS calendar_year,
    quarter(listing_date)::INTEGER AS calendar_quarter, count(*) AS total_listings
FROM current_adverts
WHERE listing_date IS NOT NULL
GROUP BY ALL
