-- Violations of the not-null, unique and lineage rules.
WITH nulls AS (
    SELECT 'silver_election_results' AS table_name, * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(year|.*_name|party|votes|position)$')) FROM silver_election_results
    ) ON COLUMNS(*) INTO NAME subject VALUE violations)
    UNION ALL SELECT 'silver_affidavits', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(year|.*_name)$')) FROM silver_affidavits
    ) ON COLUMNS(*))
    UNION ALL SELECT 'silver_census', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(.*_name|total_population)$')) FROM silver_census
    ) ON COLUMNS(*))
), keyed(table_name, parts) AS (
    SELECT 'election_results', [year::TEXT, state_name, constituency_name, candidate_name]
        FROM election_results
    UNION ALL SELECT 'candidate_affidavits', [year::TEXT, state_name, constituency_name, candidate_name]
        FROM candidate_affidavits
    UNION ALL SELECT 'silver_election_results', [year::TEXT, state_name, constituency_name, candidate_name]
        FROM silver_election_results
    UNION ALL SELECT 'silver_affidavits', [year::TEXT, state_name, constituency_name, candidate_name]
        FROM silver_affidavits
    UNION ALL SELECT 'census_districts', [state_code, district_code] FROM census_districts
    UNION ALL SELECT 'silver_census', [state_name, district_name] FROM silver_census
    -- A key that never offends keeps an empty table present.
    UNION ALL SELECT unnest([
        'election_results', 'candidate_affidavits', 'census_districts',
        'silver_election_results', 'silver_affidavits', 'silver_census'
    ]), [NULL]
), findings AS (
    SELECT table_name, 'not_null' AS rule, subject, violations FROM nulls
    UNION ALL SELECT table_name, 'unique', 'natural_key',
            count(*) FILTER (copies > 1 AND list_count(parts) = len(parts))
        FROM (SELECT *, count(*) OVER (PARTITION BY table_name, parts) AS copies FROM keyed) GROUP BY 1
    UNION ALL SELECT 'silver_election_results', 'lineage', 'bronze_id', count(*)
        FROM silver_election_results ANTI JOIN election_results USING (result_id)
    UNION ALL SELECT 'silver_affidavits', 'lineage', 'bronze_id', count(*)
        FROM silver_affidavits ANTI JOIN candidate_affidavits USING (affidavit_id)
    UNION ALL SELECT 'silver_census', 'lineage', 'bronze_id', count(*)
        FROM silver_census ANTI JOIN census_districts USING (census_id)
)
SELECT *, violations = 0 AS passed FROM findings
