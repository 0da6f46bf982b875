-- The vote shares of winners and others in 40 common bins.
WITH shares AS (
    SELECT if(position = 1, 'Winner (Pos 1)', 'Non-Winner') AS outcome, vote_share AS amount,
        if(min(amount) OVER () = max(amount) OVER (), 0.5, 0) AS padding,
        min(amount) OVER () - padding AS lo, max(amount) OVER () + padding AS hi
    FROM silver_election_results WHERE vote_share IS NOT NULL
), counted AS (
    SELECT outcome, lo, (hi - lo) / 40 AS width, count(*) AS total, unnest(range(40))::INT AS bin,
        histogram(least(floor((amount - lo) / (hi - lo) * 40), 39)::INT) AS counts
    FROM shares GROUP BY outcome, lo, hi
)
SELECT outcome, bin, lo + bin * width AS bin_start, bin_start + width AS bin_end,
    coalesce(counts[bin], 0)::BIGINT AS row_count, row_count / (width * total) AS density
FROM counted
