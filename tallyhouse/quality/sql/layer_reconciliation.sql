-- Bronze and silver row counts.
WITH counts(dataset, bronze_rows, silver_rows) AS (
    SELECT 'results', count(*), (SELECT count(*) FROM silver_election_results) FROM election_results
    UNION ALL SELECT 'affidavits', count(*), (SELECT count(*) FROM silver_affidavits)
        FROM candidate_affidavits
    UNION ALL SELECT 'census', count(*), (SELECT count(*) FROM silver_census) FROM census_districts
)
SELECT *, bronze_rows - silver_rows AS dropped_rows,
    100 * dropped_rows / nullif(bronze_rows, 0) AS dropped_pct, if(silver_rows > 0, 'OK', 'EMPTY') AS status
FROM counts
