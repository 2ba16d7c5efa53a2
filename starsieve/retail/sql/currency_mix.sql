-- The share of facts in each currency.
-- uses: retail/transaction_facts
SELECT currency, count(*) AS n, 100.0 * n / sum(n) OVER () AS share_pct
FROM transaction_facts
WHERE currency IS NOT NULL
GROUP BY currency
