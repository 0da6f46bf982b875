-- The result rows that share their natural key.
SELECT result_id, year, state_name, constituency_name, candidate_name, party, votes, source_file,
    count(*) OVER same AS copies, row_number() OVER (same ORDER BY result_id) AS copy_no,
    count(DISTINCT (party, votes, position)) OVER same > 1 AS conflicting
FROM election_results
WINDOW same AS (PARTITION BY year, state_name, constituency_name, candidate_name)
QUALIFY copies > 1
