-- The dates on which current adverts were posted.
-- uses: cars/current_adverts
SELECT
    row_number() OVER (ORDER BY full_date) AS date_id, full_date,
    year(full_date)::INTEGER AS calendar_year, quarter(full_date)::INTEGER AS calendar_quarter,
    month(full_date)::INTEGER AS calendar_month, day(full_date)::INTEGER AS day_of_month,
    dayname(full_date) AS day_name, weekofyear(full_date)::INTEGER AS week_of_year
FROM (SELECT DISTINCT listing_date AS full_date FROM current_adverts WHERE listing_date IS NOT NULL)
