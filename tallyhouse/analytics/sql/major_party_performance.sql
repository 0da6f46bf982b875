-- The large parties by win rate.
SELECT row_number() OVER (ORDER BY win_rate_pct DESC, party)::INT AS rank, *
FROM (
    SELECT party, count(candidate_name) AS total_candidates, count(*) FILTER (position = 1) AS total_wins,
        avg(vote_share) AS avg_vote_share, 100 * total_wins / total_candidates AS win_rate_pct
    FROM silver_election_results WHERE party IS NOT NULL GROUP BY party HAVING total_candidates >= 50
)
QUALIFY rank <= 15
