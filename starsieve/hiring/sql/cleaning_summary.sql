-- Repeats removed, and the share of the remaining candidates who are hired.
-- uses: hiring/first_applications
SELECT
    count(*) AS rows_before,
    count(*) FILTER (NOT is_kept) AS rows_removed,
    count(*) FILTER (is_kept) AS rows_after,
    count(*) FILTER (is_kept AND hired = 1) AS n_hired,
    count(*) FILTER (is_kept AND hired = 0) AS n_not_hired,
    round_even(10000 * n_hired / nullif(rows_after, 0), 0) / 100 AS hired_pct,
    round_even(10000 * n_not_hired / nullif(rows_after, 0), 0) / 100 AS not_hired_pct
FROM first_applications
