-- A one-way analysis of variance for each factor and score.
-- uses: exams/exam_factors
WITH cases AS (
    SELECT
        factor_name, score_name, label, score,
        avg(score) OVER (PARTITION BY factor_name, score_name) AS overall,
        avg(score) OVER (PARTITION BY factor_name, score_name, label) AS mean
    FROM exam_factors
    UNPIVOT (label FOR factor_name IN (COLUMNS('^(cole|estu|fami)_')))
    UNPIVOT (score FOR score_name IN (COLUMNS('^punt_')))
), sums AS (
    SELECT
        factor_name, score_name, count(*) AS n, count(DISTINCT label) AS n_groups,
        first(label ORDER BY mean DESC, label) AS best_label,
        first(label ORDER BY mean, label) AS worst_label,
        max(mean) - min(mean) AS mean_gap,
        sum((mean - overall) ** 2) AS among, sum((score - mean) ** 2) AS inside
    FROM cases
    GROUP BY factor_name, score_name
)
SELECT
    * EXCLUDE (among, inside),
    among / nullif(among + inside, 0) AS explained_share,
    among / nullif(n_groups - 1, 0) / nullif(inside / nullif(n - n_groups, 0), 0) AS f_statistic
FROM sums
