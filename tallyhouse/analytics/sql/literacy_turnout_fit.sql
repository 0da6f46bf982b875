-- State literacy against turnout, with the least-squares line.
SELECT state_name, avg_literacy_rate, avg_turnout, intercept + slope * avg_literacy_rate AS fitted_turnout,
    r, slope, intercept
FROM (
    SELECT state_name, avg_literacy_rate, avg_turnout,
        nullif(corr(avg_turnout, avg_literacy_rate) OVER (), 'NaN'::DOUBLE) AS r,
        nullif(regr_slope(avg_turnout, avg_literacy_rate) OVER (), 'NaN'::DOUBLE) AS slope,
        regr_intercept(avg_turnout, avg_literacy_rate) OVER () AS intercept
    FROM state_literacy_ranking JOIN state_turnout USING (state_name)
)
