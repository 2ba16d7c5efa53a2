-- The portals that yield no rates, and what they lack.
-- uses: context/portal_charts
SELECT page_id, url, chart_url, CASE
    WHEN chart_url IS NULL THEN 'iframe' WHEN script IS NULL THEN 'chart' ELSE 'labels'
END AS missing
FROM portal_charts
WHERE names[1] IS NULL
