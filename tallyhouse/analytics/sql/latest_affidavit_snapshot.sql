-- Cases and wealth in the most recent election.
SELECT max(year) AS year, count(*) AS affidavits, count(*) FILTER (has_criminal_case) AS with_criminal_cases,
    count(*) FILTER (is_crorepati) AS crorepatis, round(avg(total_assets) / 100000) / 100 AS avg_assets_cr
FROM silver_affidavits WHERE year = (SELECT max(year) FROM silver_affidavits)
