-- The education levels by win rate.
SELECT row_number() OVER (ORDER BY win_rate DESC, education)::INT AS rank, *
FROM (
    SELECT education, count(*) AS candidates, sum(won)::BIGINT AS wins,
        ((20000 * wins + candidates) // (2 * candidates)) / 100 AS win_rate
    FROM gold_candidate_features GROUP BY education
)
