-- Persons as the transitive closure of links within a seat. DuckDB counts edits in bytes, so each pair
-- of names is first rewritten with one byte per character.
WITH RECURSIVE standing AS (
    SELECT * FROM silver_election_results
    WHERE year IS NOT NULL AND state_name IS NOT NULL AND constituency_name IS NOT NULL
        AND candidate_name IS NOT NULL AND party IS DISTINCT FROM 'NOTA'
), pairs AS (
    SELECT a.result_id AS one, b.result_id AS other, a.candidate_name AS x, b.candidate_name AS y,
        array_to_string(list_distinct(split(x || y, '')), '') AS letters,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS bytes
    FROM standing a JOIN standing b USING (state_name, constituency_name)
    WHERE a.year <> b.year AND abs(length(x) - length(y)) <= 1
), links AS MATERIALIZED (
    SELECT one, other FROM pairs
    WHERE levenshtein(translate(x, letters, bytes), translate(y, letters, bytes)) <= 1
), reach(result_id, reached) AS (
    SELECT result_id, result_id FROM standing
    UNION SELECT result_id, other FROM reach JOIN links ON one = reached
)
SELECT result_id, year, candidate_name, person_id, count(*) OVER person AS contests,
    count(*) FILTER (position = 1) OVER person AS wins,
    count(DISTINCT candidate_name) OVER person AS spellings
FROM standing JOIN (SELECT result_id, min(reached) AS person_id FROM reach GROUP BY 1) USING (result_id)
WINDOW person AS (PARTITION BY person_id)
