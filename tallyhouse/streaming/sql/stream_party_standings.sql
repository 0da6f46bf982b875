-- The win rates per year and party over the complete tables.
SELECT year, party, count(*) AS candidates, sum(won)::BIGINT AS wins,
    ((20000 * wins + candidates) // (2 * candidates)) / 100 AS win_rate
FROM gold_candidate_features WHERE party IS NOT NULL GROUP BY year, party
