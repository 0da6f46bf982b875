-- The states by mean district literacy.
SELECT row_number() OVER (ORDER BY round(avg_literacy_rate, 6) DESC, state_name)::INT AS rank, *,
    rank <= 5 AS top_five, count(*) OVER () - rank < 5 AS bottom_five
FROM (
    SELECT state_name, count(literacy_rate) AS districts, avg(literacy_rate) AS avg_literacy_rate
    FROM silver_census WHERE state_name IS NOT NULL GROUP BY state_name HAVING districts > 0
)
