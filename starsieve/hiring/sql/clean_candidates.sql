-- The first application per email, cleaned.
-- uses: hiring/first_applications
SELECT * EXCLUDE (date_text, n_applications, is_kept) REPLACE (if(
    country IN ('United States Of America', 'United States Minor Outlying Islands'), 'USA', country
) AS country)
FROM first_applications
WHERE is_kept
