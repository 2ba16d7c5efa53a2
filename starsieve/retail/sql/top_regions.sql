-- The ten regions with the highest transaction value.
-- uses: retail/transaction_facts
SELECT region, coalesce(sum(amount_usd), 0) AS total_usd,
    row_number() OVER (ORDER BY total_usd DESC, region)::INTEGER AS rank_no
FROM transaction_facts
WHERE region IS NOT NULL
GROUP BY region
QUALIFY rank_no <= 10
