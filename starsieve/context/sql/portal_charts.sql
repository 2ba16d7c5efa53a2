-- Each statistics portal with the latest fetch of the chart that it embeds.
-- uses: context/page_links
SELECT portal.page_id, portal.url, link AS chart_url, chart.html AS script, regexp_extract_all(
    regexp_extract(chart.html, '(?s)labels:\s*\[(.*?)\]', 1), '["'']([^"'']*)["'']', 1
) AS names
FROM page_bodies AS portal
LEFT JOIN page_links ON page_links.page_id = portal.page_id AND address = regexp_extract(
    portal.body, '(?i)<iframe[^>]*src=["'']([^"'']*gra-PMDepartamental[^"'']*)', 1
)
LEFT JOIN page_bodies AS chart ON chart.url = link AND chart.is_latest
WHERE portal.page_kind = 'poverty_portal'
