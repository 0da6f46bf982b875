-- The second page of 25 among the independent candidates of 2019.
SELECT row_number() OVER (
        ORDER BY year DESC, state_name NULLS LAST, constituency_name, affidavit_id, result_id, census_id
    ) AS row_no,
    count(*) OVER () AS total, ceil(total / 25)::BIGINT AS total_pages, *
FROM gold_candidate_features WHERE party = 'IND' AND year = 2019
QUALIFY row_no BETWEEN 26 AND 50
