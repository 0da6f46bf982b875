-- The ten parties with most wins.
SELECT row_number() OVER (ORDER BY wins DESC, party)::INT AS rank, *
FROM (
    SELECT party, count(*) AS candidates, sum(won)::BIGINT AS wins,
        ((20000 * wins + candidates) // (2 * candidates)) / 100 AS win_rate
    FROM gold_candidate_features WHERE party IS NOT NULL GROUP BY party HAVING candidates >= 5
)
QUALIFY rank <= 10
