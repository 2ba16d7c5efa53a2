-- The ten least frequent pairs of country and category.
-- uses: retail/transaction_facts
SELECT country, category, count(*) AS n,
    row_number() OVER (ORDER BY n, country, category)::INTEGER AS rank_no
FROM transaction_facts
WHERE country IS NOT NULL AND category IS NOT NULL
GROUP BY country, category
QUALIFY rank_no <= 10
