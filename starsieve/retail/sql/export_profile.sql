-- Sizes, repeats and nulls of the fact and the daily totals, with empty text as null.
-- uses: retail/daily_totals
UNPIVOT (
    SELECT
        count(*) AS fact_rows,
        (SELECT count(*) FROM daily_totals) AS daily_rows,
        count(*) - count(DISTINCT txn_id) AS duplicates_txn_id,
        count(*) - count(ts) AS invalid_ts,
        count(*) - count(nullif(COLUMNS('.+')::VARCHAR, '')) AS 'nulls_\0'
    FROM transaction_facts
) ON COLUMNS(*) INTO NAME metric VALUE n
