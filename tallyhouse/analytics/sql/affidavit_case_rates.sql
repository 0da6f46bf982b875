-- The shares of affidavits with an outcome and with cases.
SELECT count(*) AS total, count(position) AS matched, count(total_assets) AS with_assets,
    count(*) FILTER (has_criminal_case) AS with_cases, count(*) FILTER (has_serious_case) AS with_serious,
    100 * matched / nullif(total, 0) AS matched_pct, 100 * with_cases / nullif(total, 0) AS cases_pct,
    100 * with_serious / nullif(total, 0) AS serious_pct
FROM affidavit_outcomes
