-- The states by mean turnout.
SELECT row_number() OVER (ORDER BY round(avg(turnout_percentage), 6) DESC, state_name)::INT AS rank,
    state_name, avg(turnout_percentage) AS avg_turnout, count(turnout_percentage) AS row_count
FROM silver_election_results WHERE state_name IS NOT NULL GROUP BY state_name HAVING row_count > 0
