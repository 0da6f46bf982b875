-- Every affidavit with its results, if any.
SELECT affidavit_id, result_id, a.year, r.state_name, a.* EXCLUDE (affidavit_id, year, state_name),
    position, votes, vote_share, if(position = 1, 1, 0) AS won
FROM silver_affidavits a
LEFT JOIN silver_election_results r
    ON r.year = a.year AND r.constituency_name = a.constituency_name AND r.candidate_name = a.candidate_name
