-- Winners and losers in all results and in the training table.
WITH totals AS (
    SELECT 'results' AS source, count(*) AS total, count(*) FILTER (position = 1) AS winners
    FROM silver_election_results
    UNION ALL SELECT 'gold', count(*), count(*) FILTER (won = 1) FROM gold_candidate_features
)
SELECT source, won, if(won = 1, winners, total - winners) AS row_count,
    100 * row_count / nullif(total, 0) AS share_pct,
    (total - winners) // greatest(winners, 1) AS imbalance_ratio
FROM (SELECT *, unnest([0, 1]) AS won FROM totals)
