-- The ten most populous districts.
SELECT row_number() OVER (ORDER BY total_population DESC, census_id)::INT AS rank,
    census_id, state_name, district_name, total_population, literacy_rate, sex_ratio
FROM silver_census QUALIFY rank <= 10
