-- The numeric inputs, filled with their medians and scaled to mean 0 and variance 1.
WITH filled AS (
    SELECT affidavit_id, result_id, census_id, won, coalesce(
        COLUMNS('_cases$|^total_|_rate$|_ratio$|_percentage$|^worker|^electors')::DOUBLE,
        median(COLUMNS('_cases$|^total_|_rate$|_ratio$|_percentage$|^worker|^electors')::DOUBLE) OVER ()
    )
    FROM gold_candidate_features
)
SELECT affidavit_id, result_id, census_id, won,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY won)) AS class_weight,
    (
        COLUMNS(* EXCLUDE (affidavit_id, result_id, census_id, won))
        - avg(COLUMNS(* EXCLUDE (affidavit_id, result_id, census_id, won))) OVER ()
    ) / coalesce(
        nullif(stddev_pop(COLUMNS(* EXCLUDE (affidavit_id, result_id, census_id, won))) OVER (), 0), 1
    )
FROM filled
