-- Each address that a page links to, as written and resolved against the page's url.
-- uses: context/page_bodies
WITH written AS (
    SELECT DISTINCT page_id, regexp_extract(url, '^\w+://[^/]+') AS site,
        regexp_extract(url, '^\w+://[^/]+([^?]*)', 1) AS path,
        unnest(regexp_extract_all(body, '(?i)(?:href|src)=["'']([^"'']*)', 1)) AS address
    FROM page_bodies
)
SELECT page_id, address, CASE
    WHEN address LIKE '%://%' THEN address
    WHEN address LIKE '//%' THEN split_part(site, '//', 1) || address
    WHEN address LIKE '/%' THEN site || address
    WHEN address LIKE '?%' THEN site || path || address
    WHEN address LIKE '../%' THEN site || regexp_replace(path, '([^/]+/)?[^/]*$', '') || address[4:]
    ELSE site || regexp_replace(path, '[^/]*$', '') || address
END AS link
FROM written
