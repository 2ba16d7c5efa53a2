-- Thirty equally wide bins per series of scores.
-- uses: exams/score_series
WITH bins AS (
    SELECT *, unnest(range(30))::INTEGER AS bin_no
    FROM (
        SELECT score_name, periodo, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS low, max(value) + margin - low AS span
        FROM score_series
        GROUP BY score_name, periodo
    )
)
SELECT
    score_name, periodo, bin_no,
    low + span * bin_no / 30 AS bin_low, low + span * (bin_no + 1) / 30 AS bin_high,
    count(*) FILTER (
        30 * (value - low) >= span * bin_no AND (30 * (value - low) < span * (bin_no + 1) OR bin_no = 29)
    ) AS n
FROM bins JOIN score_series USING (score_name, periodo)
GROUP BY score_name, periodo, bin_no, low, span
