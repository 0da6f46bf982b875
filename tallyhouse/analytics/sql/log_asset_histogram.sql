-- Declared assets on a logarithmic scale in 40 bins.
WITH logs AS (
    SELECT total_assets, log10(greatest(total_assets, 1)) AS amount,
        if(min(amount) OVER () = max(amount) OVER (), 0.5, 0) AS padding,
        min(amount) OVER () - padding AS lo, max(amount) OVER () + padding AS hi
    FROM affidavit_outcomes WHERE total_assets IS NOT NULL
), counted AS (
    SELECT lo, (hi - lo) / 40 AS width, unnest(range(40))::INT AS bin,
        histogram(least(floor((amount - lo) / (hi - lo) * 40), 39)::INT) AS counts
    FROM logs GROUP BY lo, hi HAVING max(total_assets) > 0
)
SELECT bin, lo + bin * width AS bin_start, bin_start + width AS bin_end,
    coalesce(counts[bin], 0)::BIGINT AS row_count
FROM counted
