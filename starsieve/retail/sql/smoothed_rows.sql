-- Each daily total with the mean over seven consecutive rows.
-- uses: retail/daily_totals
SELECT * EXCLUDE (n),
    avg(total_usd) OVER (ORDER BY txn_date, region, country, category ROWS 6 PRECEDING) AS rolling7
FROM daily_totals
