-- The facts whose dollar amount lies beyond the fences of a box plot.
-- uses: retail/transaction_facts
SELECT txn_id, amount_usd, q[1] - 1.5 * (q[2] - q[1]) AS fence_low,
    q[2] + 1.5 * (q[2] - q[1]) AS fence_high, if(amount_usd < fence_low, 'low', 'high') AS side
FROM (SELECT *, quantile_cont(amount_usd, [0.25, 0.75]) OVER () AS q FROM transaction_facts)
WHERE amount_usd NOT BETWEEN fence_low AND fence_high
