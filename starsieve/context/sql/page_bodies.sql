-- Fetched pages with entities decoded, and their body without comments, styles and scripts.
-- The statements on pages use patterns, which suffice for the regular markup of the sample pages.
WITH decoded AS (
    SELECT page_id, url, page_kind, fetched_at, array_to_string(list_transform(
        regexp_extract_all(html, '&#?\w+;|[^&]+|&'),
        lambda piece: coalesce(
            chr(TRY_CAST(regexp_extract(piece, '^&#(\d+);$', 1) AS INTEGER)),
            MAP {
                '&amp;': '&', '&nbsp;': chr(160), '&deg;': '°', '&sup2;': '²', '&mdash;': '—',
                '&aacute;': 'á', '&eacute;': 'é', '&iacute;': 'í', '&oacute;': 'ó', '&uacute;': 'ú',
                '&Iacute;': 'Í', '&euml;': 'ë', '&Euml;': 'Ë', '&uuml;': 'ü', '&ntilde;': 'ñ'
            }[piece],
            piece
        )
    ), '') AS html
    FROM scraped_pages
    WHERE html IS NOT NULL
)
SELECT *,
    regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g') AS body,
    page_id = max(page_id) OVER (PARTITION BY url) AS is_latest
FROM decoded
