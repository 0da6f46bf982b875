-- Each request once, with defaults and broken limits.
WITH filled AS (
    SELECT DISTINCT profile_id, coalesce(party, 'IND') AS party, coalesce(education, 'Graduate') AS education,
        coalesce(COLUMNS('criminal_cases$'), 0),
        if(isnan(COLUMNS('assets|liabilities')), NULL, COLUMNS('assets|liabilities')), total_population,
        if(isnan(COLUMNS('_rat|^s._percentage|^worker_')), NULL, COLUMNS('_rat|^s._percentage|^worker_')),
        if(isnan(electors), NULL, electors) AS electors,
        coalesce(if(isnan(turnout_percentage), NULL, turnout_percentage), 65) AS turnout_percentage,
        coalesce(total_candidates, 10) AS total_candidates
    FROM candidate_profiles
)
SELECT *, list_filter([
    if(criminal_cases < 0, 'criminal_cases', NULL),
    if(serious_criminal_cases < 0, 'serious_criminal_cases', NULL),
    if(turnout_percentage < 0 OR turnout_percentage > 100, 'turnout_percentage', NULL),
    if(total_candidates < 2, 'total_candidates', NULL)
], lambda field: field IS NOT NULL) AS errors, len(errors) = 0 AS valid
FROM filled
