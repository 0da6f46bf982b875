-- The page of 50 that lies halfway through all candidates.
SELECT row_number() OVER (
        ORDER BY year DESC, state_name NULLS LAST, constituency_name, affidavit_id, result_id, census_id
    ) AS row_no,
    count(*) OVER () AS total, ceil(total / 50)::BIGINT AS total_pages, ceil(total_pages / 2)::BIGINT AS page, *
FROM gold_candidate_features
QUALIFY ceil(row_no / 50) = page
