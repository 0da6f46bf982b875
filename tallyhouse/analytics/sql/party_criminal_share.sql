-- The parties by their share of candidates with cases.
SELECT row_number() OVER (ORDER BY pct_with_cases DESC, party)::INT AS rank, *
FROM (
    SELECT party, count(candidate_name) AS total,
        100 * count(*) FILTER (has_criminal_case) / count(*) AS pct_with_cases
    FROM affidavit_outcomes WHERE party IS NOT NULL GROUP BY party HAVING total >= 30
)
QUALIFY rank <= 15
