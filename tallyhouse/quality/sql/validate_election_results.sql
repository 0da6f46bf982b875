-- The six checks on the bronze results.
WITH counts(check_name, checked, failed) AS (
    SELECT 'constituency_not_null', count(*), count(*) - count(constituency_name) FROM election_results
    UNION ALL SELECT 'vote_share_range', count(*), count(*) FILTER (vote_share < 0 OR vote_share > 100)
        FROM election_results WHERE NOT isnan(vote_share)
    UNION ALL SELECT 'unique_candidates', count(*), (SELECT count(*) FROM duplicate_candidate_rows)
        FROM election_results
    UNION ALL SELECT 'vote_share_sum', count(*), count(*) FILTER (NOT within_tolerance)
        FROM contest_share_sums
    UNION ALL SELECT 'position_positive', count(position), count(*) FILTER (position < 1)
        FROM election_results
    UNION ALL SELECT 'year_range', count(year), count(*) FILTER (year < 1950 OR year > 2030)
        FROM election_results
)
SELECT *, CASE check_name
    WHEN 'vote_share_sum' THEN checked > 0 AND 20 * failed <= checked
    WHEN 'year_range' THEN checked > 0 AND failed = 0
    ELSE failed = 0
END AS passed
FROM counts
