-- Counts, spread, quartiles and outliers of the numeric columns.
-- uses: hiring/numeric_values
WITH boxes AS (
    SELECT
        column_name, count(value) AS n, count(*) - n AS n_null, avg(value) AS mean_value,
        stddev_samp(value) AS std_value, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM numeric_values
    GROUP BY column_name
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN numeric_values USING (column_name)
)
SELECT * EXCLUDE (candidate_id, value, inside), min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
