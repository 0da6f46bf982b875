-- Each seat compared with every district of its state. DuckDB counts edits in bytes, so each pair of
-- names is first rewritten with one byte per character.
WITH seats AS (
    SELECT DISTINCT state_name, constituency_name FROM silver_election_results
    WHERE state_name IS NOT NULL AND constituency_name IS NOT NULL
), pairs AS (
    SELECT *, array_to_string(list_distinct(split(constituency_name || district_name, '')), '') AS letters,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS bytes
    FROM seats JOIN silver_census USING (state_name)
), best AS (
    SELECT state_name, constituency_name, census_id, district_name, levenshtein(
        translate(constituency_name, letters, bytes), translate(district_name, letters, bytes)
    )::INT AS distance, literacy_rate
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY state_name, constituency_name ORDER BY distance, census_id) = 1
)
SELECT * FROM seats LEFT JOIN best USING (state_name, constituency_name)
