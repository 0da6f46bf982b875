-- The first 200 matches of a pattern within one state.
SELECT row_number() OVER (
        ORDER BY year DESC, state_name NULLS LAST, constituency_name, affidavit_id, result_id, census_id
    ) AS row_no,
    count(*) OVER () AS total, ceil(total / 200)::BIGINT AS total_pages, affidavit_id, result_id, census_id,
    year, state_name, constituency_name, candidate_name, party, criminal_cases, education, won
FROM gold_candidate_features
WHERE state_name = 'Varundesh' AND (
    regexp_matches(candidate_name, '^dr\.|pur|van', 'i')
    OR regexp_matches(constituency_name, '^dr\.|pur|van', 'i')
)
QUALIFY row_no <= 200
