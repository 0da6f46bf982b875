-- The four feature joins, carried out and counted.
WITH joined(join_name, left_id, matched) AS (
    SELECT 'affidavits_to_results', affidavit_id, result_id IS NOT NULL FROM silver_affidavits
        LEFT JOIN silver_election_results USING (year, constituency_name, candidate_name)
    UNION ALL SELECT 'results_to_affidavits', result_id, affidavit_id IS NOT NULL FROM silver_election_results
        LEFT JOIN silver_affidavits USING (year, state_name, constituency_name, candidate_name)
    UNION ALL SELECT 'results_to_district', result_id, census_id IS NOT NULL FROM silver_election_results r
        LEFT JOIN silver_census c ON c.state_name = r.state_name AND district_name = constituency_name
    UNION ALL SELECT 'results_to_state', result_id, state_name IN (SELECT state_name FROM silver_census)
        FROM silver_election_results
    -- A row that counts for nothing keeps a join of empty tables present.
    UNION ALL SELECT
        unnest(['affidavits_to_results', 'results_to_affidavits', 'results_to_district', 'results_to_state']), NULL, NULL
)
SELECT join_name, count(DISTINCT left_id) AS left_rows,
    count(DISTINCT left_id) FILTER (matched) AS matched_rows, count(*) FILTER (matched) AS pairs,
    100 * matched_rows / nullif(left_rows, 0) AS match_pct, pairs / nullif(matched_rows, 0) AS fan_out
FROM joined GROUP BY join_name
