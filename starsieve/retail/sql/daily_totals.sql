-- Paid dollars and transactions per day, region, country and category.
-- uses: retail/transaction_facts
SELECT txn_date, region, country, category, coalesce(sum(amount_usd), 0) AS total_usd, count(*) AS n
FROM transaction_facts
WHERE status = 'paid' AND region IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
