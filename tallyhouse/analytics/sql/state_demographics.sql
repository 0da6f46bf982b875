-- Plain and population-weighted rates per state.
SELECT state_name, count(*) AS districts, sum(total_population)::BIGINT AS population,
    avg(COLUMNS('^(.*_(?:rate|ratio|percentage|participation))$')) AS "avg_\1",
    weighted_avg(COLUMNS('^(.*_(?:rate|ratio|percentage|participation))$'), total_population) AS "weighted_\1"
FROM silver_census WHERE state_name IS NOT NULL GROUP BY state_name
