-- The total of every calendar day with its seven-day mean.
-- uses: retail/daily_totals
WITH days AS (
    SELECT txn_date, coalesce(sum(total_usd), 0) AS total_usd, coalesce(sum(n), 0)::BIGINT AS n
    FROM (
        SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date
        FROM daily_totals
    )
    LEFT JOIN daily_totals USING (txn_date)
    GROUP BY txn_date
)
SELECT *, avg(total_usd) OVER (ORDER BY txn_date ROWS 6 PRECEDING) AS rolling7 FROM days
