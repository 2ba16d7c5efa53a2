-- The forms in which application dates are written.
-- uses: hiring/first_applications
SELECT
    CASE
        WHEN application_date IS NULL THEN 'unrecognised'
        WHEN date_text LIKE '%/%' THEN 'dd/MM/yyyy'
        ELSE 'yyyy-MM-dd'
    END AS date_form,
    count(*) AS n_rows, count(DISTINCT date_text) AS n_distinct,
    min(application_date) AS first_date, max(application_date) AS last_date
FROM first_applications
WHERE date_text IS NOT NULL
GROUP BY date_form
