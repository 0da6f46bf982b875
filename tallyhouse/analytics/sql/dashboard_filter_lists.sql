-- The explorer's menus of states and parties.
SELECT 'states' AS list_name, row_number() OVER (ORDER BY state_name NULLS LAST)::INT AS rank,
    state_name AS value, count(*) AS candidates
FROM gold_candidate_features GROUP BY state_name
UNION ALL
SELECT 'parties', row_number() OVER (ORDER BY count(*) DESC, party NULLS LAST)::INT, party, count(*)
FROM gold_candidate_features GROUP BY party HAVING count(*) >= 5
