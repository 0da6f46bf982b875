-- The streamed table ends up as the batch table.
SELECT * FROM silver_election_results
