-- The parties with most candidates, overall and in 2019.
SELECT 'all' AS scope, row_number() OVER (ORDER BY count(*) DESC, party)::INT AS rank, party,
    count(*) AS candidates
FROM silver_election_results WHERE party IS NOT NULL GROUP BY party QUALIFY rank <= 20
UNION ALL
SELECT '2019', row_number() OVER (ORDER BY count(*) DESC, party NULLS LAST)::INT AS rank, party, count(*)
FROM silver_election_results WHERE year = 2019 GROUP BY party QUALIFY rank <= 10
