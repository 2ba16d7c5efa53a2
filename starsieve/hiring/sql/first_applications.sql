-- Every application, tidied, with whether it is the first of its email.
SELECT
    candidate_id, lower(email) AS email, years_of_experience, seniority, code_challenge_score,
    technical_interview_score,
    array_to_string(list_transform(
        regexp_extract_all(
            trim(regexp_replace(COLUMNS('_name$|country|technology'), '[\pZ\t-\r\x85]+', ' ', 'g')),
            '\pL+|\PL'
        ),
        lambda run: upper(run[1]) || lower(run[2:])
    ), ''),
    CASE
        WHEN application_date SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN try_strptime(application_date, '%Y-%m-%d')
        WHEN application_date SIMILAR TO '\d\d/\d\d/\d{4}'
            THEN try_strptime(application_date, '%d/%m/%Y')
    END::DATE AS application_date,
    application_date AS date_text,
    coalesce(
        code_challenge_score >= 7 AND technical_interview_score >= 7
        AND NOT isnan(code_challenge_score + technical_interview_score),
        false
    )::INTEGER AS hired,
    count(*) OVER (PARTITION BY lower(email)) AS n_applications,
    candidate_id = min(candidate_id) OVER (PARTITION BY lower(email)) AS is_kept
FROM candidates
