-- Hires per year in the four focus countries.
-- uses: hiring/clean_candidates
SELECT
    year(application_date)::INTEGER AS application_year,
    count(*) FILTER (country = 'USA') AS usa,
    count(*) FILTER (country = 'Brazil') AS brazil,
    count(*) FILTER (country = 'Colombia') AS colombia,
    count(*) FILTER (country = 'Ecuador') AS ecuador,
    (sum(count(*)) OVER ())::BIGINT AS grand_total
FROM clean_candidates
WHERE hired = 1 AND application_date IS NOT NULL
    AND country IN ('USA', 'Brazil', 'Colombia', 'Ecuador')
GROUP BY application_year
