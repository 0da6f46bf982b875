-- Census names and codes after moving codes out of the name columns, file by file.
WITH judged AS (
    SELECT *,
        bool_and(regexp_full_match(state_name, '[0-9]+(\.0)?')) OVER file IS TRUE
            AND count(state_code) OVER file = 0 AS state_moved,
        bool_and(regexp_full_match(district_name, '[0-9]+(\.0)?')) OVER file IS TRUE
            AND count(district_code) OVER file = 0 AS district_moved
    FROM census_districts WINDOW file AS (PARTITION BY source_file)
)
SELECT census_id,
    if(state_moved, j.state_name, j.state_code) AS state_code,
    if(state_moved, NULL, j.state_name) AS state_name,
    if(district_moved, j.district_name, j.district_code) AS district_code,
    if(district_moved, NULL, j.district_name) AS district_name,
    state_moved, district_moved
FROM judged j
