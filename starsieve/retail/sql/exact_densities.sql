-- The true kernel density of the amounts at 200 points.
-- uses: retail/amount_series
SELECT measure_name, point_no, x, bandwidth,
    avg(exp(-0.5 * pow((x - value) / bandwidth, 2))) / (bandwidth * sqrt(2 * pi())) AS density
FROM (
    SELECT *, low + (high - low) * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM amount_series WHERE low < high)
)
GROUP BY measure_name, point_no, x, bandwidth
