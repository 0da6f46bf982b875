-- The offenders against the row-level checks in each source file.
SELECT source_file, count(*) AS row_count, count(*) - count(constituency_name) AS null_constituencies,
    count(*) FILTER (NOT isnan(vote_share) AND (vote_share < 0 OR vote_share > 100)) AS bad_shares,
    count(*) FILTER (position < 1) AS bad_positions,
    count(*) FILTER (year < 1950 OR year > 2030) AS bad_years,
    null_constituencies + bad_shares + bad_positions + bad_years = 0 AS passed,
    max(loaded_at) AS last_loaded_at
FROM election_results GROUP BY source_file
