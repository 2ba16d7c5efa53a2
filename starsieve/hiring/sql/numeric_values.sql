-- Experience and both scores of each application, one per row, with NaN as null.
SELECT candidate_id, column_name, nullif(number, 'NaN'::DOUBLE) AS value
FROM (SELECT candidate_id, COLUMNS('experience|_score')::DOUBLE FROM candidates)
UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (candidate_id))))
