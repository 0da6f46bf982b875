-- The type and nulls of every column in the three analysis tables.
WITH profiles AS (
    SELECT 'silver_election_results' AS table_name, * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), held: count(*), filled: count(COLUMNS(*))}
        FROM silver_election_results
    ) ON COLUMNS(*) INTO NAME column_name VALUE profile)
    UNION ALL SELECT 'silver_census', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), held: count(*), filled: count(COLUMNS(*))} FROM silver_census
    ) ON COLUMNS(*))
    UNION ALL SELECT 'affidavit_outcomes', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), held: count(*), filled: count(COLUMNS(*))}
        FROM affidavit_outcomes
    ) ON COLUMNS(*))
)
SELECT table_name, column_name,
    CASE profile.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(profile.kind) END
        AS data_type,
    profile.held AS row_count, profile.held - profile.filled AS null_count
FROM profiles
