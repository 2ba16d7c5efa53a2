-- Every message with its time and status read, and the reason for which it is invalid, if any.
WITH typed AS (
    SELECT *,
        CASE
            WHEN ts SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ?'
                THEN try_strptime(translate(ts, 'TZ', ' ') || '+00:00', '%Y-%m-%d %H:%M:%S%z')
            WHEN ts SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d[+-]\d\d:\d\d'
                THEN try_strptime(replace(ts, 'T', ' '), '%Y-%m-%d %H:%M:%S%z')
            WHEN ts SIMILAR TO '\d{4}/\d\d/\d\d \d\d:\d\d'
                THEN try_strptime(ts || '+00:00', '%Y/%m/%d %H:%M%z')
        END AS instant,
        CASE WHEN status IN ('paid', 'Paid', 'PAID', 'cancelled', 'refunded', 'Refunded')
            THEN lower(status)
        END AS state
    FROM retail_transactions
)
SELECT *, CASE
    WHEN coalesce(txn_id, '') = '' THEN 'missing_txn_id'
    WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id'
    WHEN coalesce(product_id, '') = '' THEN 'missing_product_id'
    WHEN coalesce(ts, '') = '' THEN 'missing_ts'
    WHEN instant IS NULL THEN 'invalid_ts'
    WHEN state IS NULL THEN 'unknown_status'
END AS fault
FROM typed
