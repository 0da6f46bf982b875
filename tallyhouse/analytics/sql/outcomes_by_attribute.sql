-- Win rates and vote shares by criminal record, wealth and education.
SELECT attribute, label, count(*) AS candidates, 100 * avg(won) AS win_rate_pct,
    avg(vote_share) AS avg_vote_share
FROM (
    SELECT won, vote_share, unnest(['criminal', 'wealth', 'education']) AS attribute, unnest([
        if(has_criminal_case, 'Has Cases', 'Clean Record'),
        if(is_crorepati, 'Crorepati (>₹1Cr)', 'Non-Crorepati'),
        education
    ]) AS label
    FROM affidavit_outcomes WHERE position IS NOT NULL
)
GROUP BY attribute, label
