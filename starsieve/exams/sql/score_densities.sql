-- The Gaussian kernel density of each series of scores at 200 points.
-- uses: exams/score_series
WITH points AS (
    SELECT *, unnest(range(200))::INTEGER AS point_no
    FROM (
        SELECT score_name, periodo, min(value) AS low, max(value) - low AS span, count(*) AS n,
            stddev_samp(value) * pow(n, -0.2) AS h
        FROM score_series
        GROUP BY score_name, periodo
        HAVING span > 0
    )
), counts AS (
    SELECT score_name, periodo, value, count(*) AS weight FROM score_series GROUP BY ALL
)
SELECT
    score_name, periodo, point_no, low + span * point_no / 199 AS x,
    sum(weight * exp(-0.5 * pow((low + span * point_no / 199 - value) / h, 2)))
        / (n * h * sqrt(2 * pi())) AS density,
    density * n * span / 30 AS scaled_count
FROM points JOIN counts USING (score_name, periodo)
GROUP BY score_name, periodo, point_no, low, span, n, h
