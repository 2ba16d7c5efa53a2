-- Hires and their shares by technology, seniority and year.
-- uses: hiring/clean_candidates
SELECT breakdown, label, count(*) AS n_hires,
    100.0 * n_hires / sum(n_hires) OVER (PARTITION BY breakdown) AS share_pct
FROM (
    SELECT technology, seniority, year(application_date)::VARCHAR AS year
    FROM clean_candidates WHERE hired = 1
) UNPIVOT (label FOR breakdown IN (technology, seniority, year))
GROUP BY breakdown, label
