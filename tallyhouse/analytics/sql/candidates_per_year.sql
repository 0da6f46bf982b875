-- Candidates and affidavits per year.
SELECT year, coalesce(r.held, 0) AS candidates, coalesce(a.held, 0) AS affidavits
FROM (SELECT year, count(*) AS held FROM silver_election_results GROUP BY year) r
FULL JOIN (SELECT year, count(*) AS held FROM silver_affidavits GROUP BY year) a USING (year)
WHERE year IS NOT NULL
