-- One row on the state-level feature table.
SELECT count(*) AS row_count,
    coalesce(list_sort(list(DISTINCT year) FILTER (year IS NOT NULL)), []) AS years,
    count(*) FILTER (won = 1) AS winners, count(district_literacy_rate) AS with_census,
    100 * avg(has_criminal_case::INT) AS criminal_pct, 100 * avg(is_crorepati::INT) AS crorepati_pct
FROM gold_state_features
