-- The one-hot slots that each valid request sets.
WITH numbers AS (
    SELECT count(*) FILTER (filled > 0) AS slots FROM (UNPIVOT (
        SELECT count(COLUMNS('_cases$|^total_|_rate$|_ratio$|_percentage$|^worker|^electors'))
        FROM gold_candidate_features
    ) ON COLUMNS(*) INTO NAME input VALUE filled)
), categories AS (
    SELECT *, ((SELECT slots FROM numbers) + row_number() OVER (ORDER BY field, category) - 1)::INT AS slot
    FROM (
        SELECT 1 AS field, coalesce(party, 'Unknown') AS category FROM gold_candidate_features
        UNION SELECT 2, coalesce(education, 'Unknown') FROM gold_candidate_features
    )
)
SELECT profile_id, party, education, p.slot AS party_slot, e.slot AS education_slot,
    ((SELECT slots FROM numbers) + (SELECT count(*) FROM categories))::INT AS width
FROM validate_candidate_profiles
LEFT JOIN categories p ON p.field = 1 AND p.category = party
LEFT JOIN categories e ON e.field = 2 AND e.category = education
WHERE valid
