-- District literacy rates in 30 bins.
WITH rates AS (
    SELECT literacy_rate AS amount, if(min(amount) OVER () = max(amount) OVER (), 0.5, 0) AS padding,
        min(amount) OVER () - padding AS lo, max(amount) OVER () + padding AS hi
    FROM silver_census WHERE literacy_rate IS NOT NULL
), counted AS (
    SELECT lo, (hi - lo) / 30 AS width, unnest(range(30))::INT AS bin,
        histogram(least(floor((amount - lo) / (hi - lo) * 30), 29)::INT) AS counts
    FROM rates GROUP BY lo, hi
)
SELECT bin, lo + bin * width AS bin_start, bin_start + width AS bin_end,
    coalesce(counts[bin], 0)::BIGINT AS row_count
FROM counted
