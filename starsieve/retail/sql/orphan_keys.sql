-- The key values of facts that the lookup tables lack.
-- uses: retail/transaction_facts
WITH listed(key_name, key_value) AS (
    SELECT 'customer_id', customer_id FROM retail_customers
    UNION ALL SELECT 'product_id', product_id FROM retail_products
    UNION ALL SELECT 'currency', currency FROM exchange_rates
    UNION ALL SELECT 'country', country FROM country_regions
), used AS (
    FROM transaction_facts
    UNPIVOT (key_value FOR key_name IN (customer_id, product_id, currency, country))
)
SELECT key_name, key_value, count(*) AS n_facts, min(ts) AS first_ts
FROM used ANTI JOIN listed USING (key_name, key_value)
GROUP BY ALL
