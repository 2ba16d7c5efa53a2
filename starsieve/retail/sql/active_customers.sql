-- Distinct customers per month and per region.
-- uses: retail/transaction_facts
SELECT breakdown, label, count(DISTINCT customer_id) AS n_customers
FROM transaction_facts UNPIVOT (label FOR breakdown IN (txn_month AS month, region))
GROUP BY ALL
