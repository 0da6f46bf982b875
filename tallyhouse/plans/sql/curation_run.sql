-- The status and row count of each curation task.
WITH facts AS (
    SELECT (SELECT bool_and(passed) FROM validate_election_results) AS clean,
        (SELECT count(*) FROM election_results) AS loaded,
        (SELECT count(*) FROM silver_election_results) AS results,
        (SELECT count(*) FROM silver_census) AS census,
        (SELECT count(*) FROM silver_affidavits) AS affidavits
)
SELECT 'validate_election_results' AS task, if(clean, 'success', 'failed') AS status, loaded AS row_count
    FROM facts
UNION ALL SELECT 'transform_election_results', if(clean, 'success', 'skipped'), if(clean, results, NULL)
    FROM facts
UNION ALL SELECT 'transform_census', 'success', census FROM facts
UNION ALL SELECT 'transform_affidavits', 'success', affidavits FROM facts
UNION ALL SELECT 'verify_silver_counts',
    if(clean, if(least(results, census, affidavits) > 0, 'success', 'failed'), 'skipped'),
    if(clean, results + census + affidavits, NULL) FROM facts
