-- The state-level features of 2019.
SELECT * FROM gold_state_features WHERE year = 2019
