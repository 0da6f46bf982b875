-- Each unmatched affidavit compared with every candidate of its contest. DuckDB counts edits in bytes,
-- so each pair of names is first rewritten with one byte per character.
WITH unmatched AS (
    SELECT * FROM silver_affidavits
    ANTI JOIN silver_election_results USING (year, constituency_name, candidate_name)
    WHERE year IS NOT NULL AND constituency_name IS NOT NULL AND candidate_name IS NOT NULL
), pairs AS (
    SELECT affidavit_id, a.candidate_name AS filed_name, result_id, r.candidate_name AS matched_name,
        array_to_string(list_distinct(split(filed_name || matched_name, '')), '') AS letters,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS bytes
    FROM unmatched a JOIN silver_election_results r USING (year, constituency_name)
    WHERE a.state_name IS NULL OR a.state_name = r.state_name
), best AS (
    SELECT affidavit_id, result_id, matched_name, levenshtein(
        translate(filed_name, letters, bytes), translate(matched_name, letters, bytes)
    )::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY affidavit_id ORDER BY distance, result_id) = 1
)
SELECT affidavit_id, year, constituency_name, candidate_name, result_id, matched_name, distance
FROM unmatched LEFT JOIN best USING (affidavit_id)
