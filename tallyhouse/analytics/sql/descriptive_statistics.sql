-- Count, mean, spread and exact quartiles of 21 measures; a row of nulls keeps every measure present.
WITH results AS (
    SELECT COLUMNS('^(year|constituency_no|.*votes|vote_share|position|electors|.*_percentage|n_cand|margin)$')::DOUBLE
    FROM silver_election_results
    UNION ALL BY NAME SELECT NULL AS year
), census AS (
    SELECT COLUMNS(* EXCLUDE (census_id, state_name, district_name))::DOUBLE FROM silver_census
    UNION ALL BY NAME SELECT NULL AS total_population
), amounts(subject, column_name, amount) AS (
    SELECT 'results', * FROM results UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'census', * FROM census UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'winners', 'vote_share', if(position = 1, vote_share, NULL) FROM results
    UNION ALL SELECT 'assets', 'total_assets', total_assets / 10000000 FROM affidavit_outcomes
    UNION ALL SELECT 'assets', 'total_assets', NULL
)
SELECT subject, column_name, count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std,
    min(amount) AS min, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75, max(amount) AS max
FROM amounts GROUP BY subject, column_name
