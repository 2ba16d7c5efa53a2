-- The true number of distinct customers per month and region, per month, per region and in all.
-- uses: retail/transaction_facts
SELECT ['month_region', 'month', 'region', 'all'][grouping(txn_month, region) + 1] AS grain,
    txn_month, region, count(*) AS n_facts, count(DISTINCT customer_id) AS n_customers
FROM transaction_facts
GROUP BY CUBE (txn_month, region)
HAVING region IS NOT NULL OR grouping(region) = 1
