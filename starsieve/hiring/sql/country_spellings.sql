-- The spellings that name a focus country. A phrase ending in a point needs a word after it.
-- uses: hiring/first_applications
WITH tested AS (
    SELECT
        country AS spelling,
        ' ' || country || ' ' AS padded,
        regexp_matches(padded, '(?i)[^\pL\p{Nd}_](USA|United States|Estados Unidos)[^\pL\p{Nd}_]')
            OR regexp_matches(padded, '(?i)[^\pL\p{Nd}_]U\.S\.[\pL\p{Nd}_]') AS "USA",
        regexp_matches(padded, '(?i)[^\pL\p{Nd}_]Bra[sz]il[^\pL\p{Nd}_]') AS "Brazil",
        regexp_matches(padded, '(?i)[^\pL\p{Nd}_]Col[ou]mbia[^\pL\p{Nd}_]') AS "Colombia",
        regexp_matches(padded, '(?i)[^\pL\p{Nd}_]Ecuador[^\pL\p{Nd}_]') AS "Ecuador"
    FROM first_applications
    WHERE is_kept
)
SELECT focus_country, spelling, count(*) AS n_candidates
FROM tested UNPIVOT (belongs FOR focus_country IN ("USA", "Brazil", "Colombia", "Ecuador"))
WHERE belongs
GROUP BY ALL
