-- Cleaned affidavits; the first filing holds each candidate and contest.
SELECT affidavit_id, year, s.clean_name AS state_name, c.clean_name AS constituency_name,
    n.clean_name AS candidate_name, p.party,
    coalesce(a.criminal_cases, 0) AS criminal_cases,
    coalesce(a.serious_criminal_cases, 0) AS serious_criminal_cases,
    (a.criminal_cases > 0) IS TRUE AS has_criminal_case,
    (a.serious_criminal_cases > 0) IS TRUE AS has_serious_case,
    e.bucket AS education, total_assets, total_liabilities, (total_assets > 10000000) IS TRUE AS is_crorepati
FROM candidate_affidavits a
LEFT JOIN clean_name_spellings s
    ON s.source = 'affidavits' AND s.field = 'state_name' AND s.raw_name = a.state_name
LEFT JOIN clean_name_spellings c
    ON c.source = 'affidavits' AND c.field = 'constituency_name' AND c.raw_name = a.constituency_name
LEFT JOIN clean_name_spellings n
    ON n.source = 'affidavits' AND n.field = 'candidate_name' AND n.raw_name = a.candidate_name
LEFT JOIN party_spellings p ON p.raw_party = a.party
JOIN education_buckets e ON e.education IS NOT DISTINCT FROM a.education
QUALIFY affidavit_id = min(affidavit_id) OVER (PARTITION BY year, s.clean_name, c.clean_name, n.clean_name)
