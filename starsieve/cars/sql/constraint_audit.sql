-- The listings that would break each constraint of the warehouse.
-- uses: cars/clean_listings cars/brand_countries
WITH checks AS (
    SELECT
        row_id,
        listing_id IS NULL AS listing_id_not_null,
        brand IS NULL AS brand_not_null,
        model IS NULL AS model_not_null,
        country IS NULL AS country_not_null,
        listing_date IS NULL AS listing_date_not_null,
        count(listing_id) OVER (PARTITION BY listing_id) > 1 AS listing_id_unique,
        length(brand) > 100 OR greatest(length(model), length(city), length(state)) > 120
            OR length(country) > 80
            OR greatest(length(fuel), length(transmission), length(seller_type)) > 30 AS text_fits,
        length(brand || ' ' || model) > 64 AS listing_key_fits
    FROM clean_listings LEFT JOIN brand_countries USING (brand)
)
SELECT constraint_name, count(*) FILTER (broken) AS n_violations,
    min(row_id) FILTER (broken) AS first_row_id
FROM checks UNPIVOT INCLUDE NULLS (broken FOR constraint_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY constraint_name
