-- Each party's vote share and seats per state and general election, against the state's election before.
WITH stood AS (
    SELECT coalesce(a.state_name, r.state_name) AS state, year, party, position, coalesce(votes, 0) AS polled
    FROM silver_election_results r LEFT JOIN state_aliases a ON a.alias = r.state_name
    WHERE election_type = 'General Election (GE)' AND year BETWEEN 1950 AND 2030 AND r.state_name IS NOT NULL
), elections AS (
    SELECT state, year, sum(polled) AS total, lag(year) OVER by_year AS previous_year,
        lag(sum(polled)) OVER by_year AS previous_total
    FROM stood GROUP BY state, year WINDOW by_year AS (PARTITION BY state ORDER BY year)
)
SELECT e.state AS state_name, e.year, party, previous_year, count(*) FILTER (s.year = e.year) AS candidates,
    count(*) FILTER (s.year = e.year AND position = 1) AS seats,
    try_cast(sum(if(s.year = e.year, polled, 0)) AS BIGINT) AS votes,
    100 * sum(if(s.year = e.year, polled, 0)) / nullif(total, 0) AS vote_pct,
    vote_pct - 100 * sum(if(s.year = e.year, 0, polled)) / nullif(previous_total, 0) AS swing,
    if(previous_year IS NULL, NULL, seats - count(*) FILTER (s.year <> e.year AND position = 1)) AS seat_change
FROM elections e JOIN stood s ON s.state = e.state AND s.year IN (e.year, previous_year)
WHERE party IS NOT NULL
GROUP BY e.state, e.year, party, previous_year, total, previous_total
