-- The rows of each source per standard state name.
WITH given AS (
    SELECT 'results' AS source, state_name AS spelling FROM silver_election_results
    UNION ALL SELECT 'affidavits', state_name FROM silver_affidavits
    UNION ALL SELECT 'census', state_name FROM silver_census
)
SELECT coalesce(a.state_name, spelling) AS state_name,
    count(*) FILTER (source = 'results') AS result_rows,
    count(*) FILTER (source = 'affidavits') AS affidavit_rows,
    count(*) FILTER (source = 'census') AS census_rows,
    count(*) FILTER (source = 'results' AND a.state_name <> spelling) AS renamed_result_rows,
    result_rows > 0 AND census_rows = 0 AS lacks_census
FROM given LEFT JOIN state_aliases a ON a.alias = spelling AND source <> 'census'
WHERE spelling IS NOT NULL
GROUP BY 1
