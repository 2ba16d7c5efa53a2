-- Every listing with a parsed date and normalised text, and whether it repeats an earlier one.
WITH dated AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(listing_date, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')::DATE
        AS listing_date
    )
    FROM car_listings
), marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_id, brand, model, model_year, mileage_km, price_usd, city, state, fuel,
            transmission, seller_type, listing_date
        ORDER BY row_id
    ) > 1 AS is_duplicate
    FROM dated
)
SELECT row_id, listing_id, model_year, mileage_km, price_usd, listing_date, is_duplicate,
    lower(regexp_replace(
        COLUMNS('^(brand|model|city|state|fuel|transmission|seller_type)$'),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ))
FROM marked
