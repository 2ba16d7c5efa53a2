-- The fact of each transaction, with the position and arrival of the message it comes from.
-- uses: retail/judged_messages
WITH earliest AS (
    SELECT *, (instant AT TIME ZONE 'UTC')::DATE AS txn_date, TRY_CAST(regexp_extract(
        translate(amount, ',$€', '.'), '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+))[\pZ\t-\r\x85]*$', 1
    ) AS DOUBLE) AS number
    FROM judged_messages
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY instant, row_id) = 1
)
SELECT
    txn_id, customer_id, product_id, instant AS ts, txn_date,
    strftime(txn_date, '%Y-%m') AS txn_month, country, region, category, state AS status, currency,
    number AS amount,
    number * TRY_CAST(regexp_extract(trim(rate_to_usd), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
        AS amount_usd,
    row_id, received_at
FROM earliest
LEFT JOIN retail_customers USING (customer_id)
LEFT JOIN retail_products USING (product_id)
LEFT JOIN country_regions USING (country)
LEFT JOIN exchange_rates USING (currency)
