-- Recent elections beside figures on the whole bronze table.
SELECT *
FROM (SELECT year, count(*) AS candidates FROM election_results WHERE year >= 2009 GROUP BY year), (
    SELECT count(*) AS total_rows, min(year) AS first_year, max(year) AS last_year,
        count(DISTINCT year) AS elections, count(DISTINCT state_name) AS states
    FROM election_results
)
