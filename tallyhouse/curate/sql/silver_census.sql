-- Populated districts with standard names; the rates are rounded in integer arithmetic.
WITH rated AS (
    SELECT *, list_transform([
        [100 * total_literate::HUGEINT, total_population],
        [1000 * female_population::HUGEINT, nullif(male_population, 0)],
        [100 * sc_population::HUGEINT, total_population],
        [100 * st_population::HUGEINT, total_population],
        [100 * total_workers::HUGEINT, total_population]
    ], lambda q: sign(q[1]) * sign(q[2]) * ((200 * abs(q[1]) + abs(q[2])) // (2 * abs(q[2]))) / 100) AS rates
    FROM census_districts WHERE total_population > 0
)
SELECT census_id, coalesce(a.state_name, s.clean_name) AS state_name, d.clean_name AS district_name,
    total_population, male_population, female_population, rates[1] AS literacy_rate, rates[2] AS sex_ratio,
    rates[3] AS sc_percentage, rates[4] AS st_percentage, rates[5] AS worker_participation
FROM rated r
LEFT JOIN clean_name_spellings s
    ON s.source = 'census' AND s.field = 'state_name' AND s.raw_name = r.state_name
LEFT JOIN clean_name_spellings d
    ON d.source = 'census' AND d.field = 'district_name' AND d.raw_name = r.district_name
LEFT JOIN state_aliases a ON a.alias = s.clean_name
