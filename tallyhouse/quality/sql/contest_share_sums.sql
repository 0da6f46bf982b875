-- The summed vote shares of every fully named contest.
SELECT year, state_name, constituency_name, count(*) AS candidates,
    count(*) FILTER (vote_share IS NULL OR isnan(vote_share)) AS missing_shares,
    round(coalesce(sum(vote_share) FILTER (NOT isnan(vote_share)), 0), 6) AS share_sum,
    share_sum BETWEEN 95 AND 105 AS within_tolerance
FROM election_results
WHERE year IS NOT NULL AND state_name IS NOT NULL AND constituency_name IS NOT NULL
GROUP BY year, state_name, constituency_name
