-- The applications whose email occurs more than once.
-- uses: hiring/first_applications
SELECT candidate_id, email, first_name, last_name, n_applications, is_kept
FROM first_applications
WHERE n_applications > 1
