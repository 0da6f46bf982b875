-- The silver contests that don't have their declared number of candidates, or exactly one winner.
WITH contests AS (
    SELECT year, state_name, constituency_name, count(*) AS candidates, max(n_cand) AS declared_candidates,
        count(*) FILTER (position = 1) AS winners
    FROM silver_election_results
    WHERE year IS NOT NULL AND state_name IS NOT NULL AND constituency_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, list_filter([
    if(candidates < declared_candidates, 'missing_candidates', NULL),
    if(candidates > declared_candidates, 'surplus_candidates', NULL),
    if(winners = 0, 'no_winner', NULL),
    if(winners > 1, 'several_winners', NULL)
], lambda problem: problem IS NOT NULL) AS problems
FROM contests WHERE len(problems) > 0
