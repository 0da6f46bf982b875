-- Affidavits with their results and the district named like the seat.
SELECT affidavit_id, result_id, census_id, r.year, r.state_name, r.constituency_name, r.candidate_name,
    a.party, criminal_cases, serious_criminal_cases, education, total_assets, total_liabilities, is_crorepati,
    total_population, literacy_rate, sex_ratio, sc_percentage, st_percentage, worker_participation,
    electors, turnout_percentage, n_cand AS total_candidates, if(position = 1, 1, 0) AS won
FROM silver_affidavits a
JOIN silver_election_results r USING (year, constituency_name, candidate_name)
LEFT JOIN silver_census c ON c.state_name = r.state_name AND c.district_name = r.constituency_name
