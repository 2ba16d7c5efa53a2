-- Box statistics of scores across the labels of six factors.
-- uses: exams/typed_exams
WITH scores AS (
    SELECT
        score_name, score, avg(score) OVER (PARTITION BY score_name) AS overall_mean,
        COLUMNS('^(periodo|cole_area_|cole_bilingue|fami_numlibros|fami_tieneinternet)')::VARCHAR,
        CASE cole_naturaleza
            WHEN 'OFICIAL' THEN 'Público' WHEN 'NO OFICIAL' THEN 'Privado' ELSE cole_naturaleza
        END AS cole_naturaleza
    FROM typed_exams UNPIVOT (score FOR score_name IN (COLUMNS('^punt_')))
), shown AS (
    SELECT factor_name, score_name, label, score::DOUBLE AS score, overall_mean
    FROM scores UNPIVOT (label FOR factor_name IN (COLUMNS('^(periodo|cole_|fami_)')))
    WHERE CASE factor_name
        WHEN 'cole_naturaleza' THEN score_name <> 'punt_ingles'
        WHEN 'fami_numlibros' THEN score_name = 'punt_lectura_critica'
        WHEN 'fami_tieneinternet' THEN score_name IN ('punt_matematicas', 'punt_c_naturales')
        WHEN 'cole_bilingue' THEN score_name = 'punt_ingles'
        ELSE score_name = 'punt_global'
    END
), boxes AS (
    SELECT factor_name, score_name, label, count(*) AS n, avg(score) AS mean_score,
        quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
        quantile_cont(score, 0.75) AS q3
    FROM shown
    GROUP BY ALL
), judged AS (
    SELECT *, score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN shown USING (factor_name, score_name, label)
)
SELECT * EXCLUDE (score, inside), min(score) FILTER (inside) AS whisker_low,
    max(score) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
