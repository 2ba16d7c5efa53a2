-- The size of a transaction in dollars per category.
-- uses: retail/transaction_facts
SELECT category, count(amount_usd) AS n, avg(amount_usd) AS mean_usd,
    stddev_samp(amount_usd) AS std_usd, min(amount_usd) AS min_usd, max(amount_usd) AS max_usd
FROM transaction_facts
WHERE category IS NOT NULL
GROUP BY category
