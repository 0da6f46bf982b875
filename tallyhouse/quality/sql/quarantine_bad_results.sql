-- The result rows that fail a row-level check, with the reasons.
SELECT result_id, year, state_name, constituency_name, candidate_name, source_file, list_filter([
    if(constituency_name IS NULL, 'constituency_not_null', NULL),
    if(NOT isnan(vote_share) AND (vote_share < 0 OR vote_share > 100), 'vote_share_range', NULL),
    if(copy_no > 1, 'unique_candidates', NULL),
    if(position < 1, 'position_positive', NULL),
    if(year < 1950 OR year > 2030, 'year_range', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM election_results LEFT JOIN (SELECT result_id, copy_no FROM duplicate_candidate_rows) USING (result_id)
WHERE len(reasons) > 0
