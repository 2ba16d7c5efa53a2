-- Thirty equally wide bins of the amounts before and after conversion.
-- uses: retail/amount_series
WITH spans AS (
    SELECT measure_name, value, if(low = high, low - 0.5, low) AS start,
        if(low = high, 1, high - low) AS span, unnest(range(30))::INTEGER AS bin_no
    FROM amount_series
)
SELECT
    measure_name, bin_no,
    start + span * bin_no / 30 AS bin_low, start + span * (bin_no + 1) / 30 AS bin_high,
    count(*) FILTER (least(floor(30 * (value - start) / span), 29) = bin_no) AS n
FROM spans
GROUP BY measure_name, bin_no, start, span
