-- Pearson's coefficient for each ordered pair of the numeric columns.
-- uses: hiring/numeric_values
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM numeric_values AS a JOIN numeric_values AS b USING (candidate_id)
GROUP BY ALL
