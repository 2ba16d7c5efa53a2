-- The curated exams that the warehouse holds.
-- uses: exams/curated_exams
SELECT * FROM curated_exams WHERE estu_depto_reside IS NOT NULL AND punt_global BETWEEN 0 AND 500
