-- The pairs of an affidavit and a result that meet by year, seat and name although their states differ.
SELECT affidavit_id, result_id, year, constituency_name, candidate_name,
    coalesce(filed.state_name, a.state_name) AS filed_state,
    coalesce(stood.state_name, r.state_name) AS result_state, if(position = 1, 1, 0) AS won
FROM silver_affidavits a
JOIN silver_election_results r USING (year, constituency_name, candidate_name)
LEFT JOIN state_aliases filed ON filed.alias = a.state_name
LEFT JOIN state_aliases stood ON stood.alias = r.state_name
WHERE filed_state <> result_state
