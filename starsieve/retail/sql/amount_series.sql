-- The amounts before and after conversion, each with the size, range and bandwidth of its series.
-- uses: retail/transaction_facts
SELECT measure_name, value, min(value) OVER series AS low, max(value) OVER series AS high,
    stddev_samp(value) OVER series * pow(count(*) OVER series, -0.2) AS bandwidth
FROM transaction_facts UNPIVOT (value FOR measure_name IN (amount, amount_usd))
WINDOW series AS (PARTITION BY measure_name)
