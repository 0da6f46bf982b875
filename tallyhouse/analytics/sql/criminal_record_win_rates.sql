-- Win rates with and without declared cases.
SELECT if(criminal_cases > 0, 'Has Criminal Cases', 'Clean Record') AS label, count(*) AS candidates,
    sum(won)::BIGINT AS wins, ((20000 * wins + candidates) // (2 * candidates)) / 100 AS win_rate
FROM gold_candidate_features GROUP BY 1
