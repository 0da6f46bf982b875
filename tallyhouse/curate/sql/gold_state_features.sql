-- Every candidate with affidavit data where filed and the state's census means.
WITH states AS (
    SELECT state_name, sum(total_population) AS population, avg(literacy_rate) AS district_literacy_rate,
        avg(sex_ratio) AS district_sex_ratio, avg(sc_percentage) AS district_sc_percentage,
        avg(st_percentage) AS district_st_percentage,
        avg(worker_participation) AS district_worker_participation
    FROM silver_census GROUP BY state_name
)
SELECT result_id, r.year, r.state_name, r.constituency_name, r.candidate_name, if(position = 1, 1, 0) AS won,
    r.party, position, votes, vote_share, constituency_type, electors, turnout_percentage,
    coalesce(criminal_cases, 0) AS criminal_cases,
    coalesce(serious_criminal_cases, 0) AS serious_criminal_cases,
    has_criminal_case IS TRUE AS has_criminal_case, has_serious_case IS TRUE AS has_serious_case,
    education, total_assets,
    round(ln(1 + if(total_assets > 0, total_assets, 0)::DOUBLE), 4) AS log_total_assets,
    total_liabilities, is_crorepati IS TRUE AS is_crorepati, s.* EXCLUDE (state_name, population),
    round(ln(1 + coalesce(population, 0)), 4) AS log_district_population
FROM silver_election_results r
LEFT JOIN silver_affidavits a USING (year, state_name, constituency_name, candidate_name)
LEFT JOIN states s ON s.state_name = r.state_name
