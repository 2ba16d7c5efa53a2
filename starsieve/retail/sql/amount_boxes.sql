-- Box statistics of the amounts before and after conversion.
-- uses: retail/amount_series
WITH boxes AS (
    SELECT measure_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM amount_series
    GROUP BY measure_name
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN amount_series USING (measure_name)
)
SELECT
    measure_name, q1, median, q3, count(*) AS n, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
    min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
