-- Cleaned results; the row loaded first holds each candidate and contest.
SELECT result_id, year, s.clean_name AS state_name, c.clean_name AS constituency_name, constituency_no,
    constituency_type, n.clean_name AS candidate_name, sex, p.party, votes,
    if(isfinite(vote_share), vote_share, NULL) AS vote_share, position,
    CASE WHEN deposit_lost IN ('yes', 'Yes', 'YES', '1', 'True') THEN true
        WHEN deposit_lost IN ('no', 'No', 'NO', '0', 'False') THEN false END AS deposit_lost,
    electors, if(isfinite(turnout_percentage), turnout_percentage, NULL) AS turnout_percentage, valid_votes,
    n_cand, margin, if(isfinite(margin_percentage), margin_percentage, NULL) AS margin_percentage,
    candidate_type, incumbent, recontest, declared_education, election_type
FROM election_results r
LEFT JOIN clean_name_spellings s
    ON s.source = 'results' AND s.field = 'state_name' AND s.raw_name = r.state_name
LEFT JOIN clean_name_spellings c
    ON c.source = 'results' AND c.field = 'constituency_name' AND c.raw_name = r.constituency_name
LEFT JOIN clean_name_spellings n
    ON n.source = 'results' AND n.field = 'candidate_name' AND n.raw_name = r.candidate_name
LEFT JOIN party_spellings p ON p.raw_party = r.party
QUALIFY result_id = min(result_id) OVER (PARTITION BY year, s.clean_name, c.clean_name, n.clean_name)
