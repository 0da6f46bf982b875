-- The dashboard's headline figures.
WITH best AS (
    SELECT party, count(*) AS wins FROM gold_candidate_features WHERE won = 1 AND party IS NOT NULL
    GROUP BY party ORDER BY wins DESC, party LIMIT 1
)
SELECT count(*) AS total_candidates, count(DISTINCT constituency_name) AS total_constituencies,
    count(DISTINCT state_name) AS total_states, coalesce((SELECT party FROM best), 'N/A') AS top_party,
    coalesce((SELECT wins FROM best), 0) AS top_party_wins
FROM gold_candidate_features
