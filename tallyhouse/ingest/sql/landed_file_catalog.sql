-- The load, encoding and size of every landed file.
WITH named AS (
    SELECT *, CASE
        WHEN NOT ends_with(file_name, '.csv') THEN NULL
        WHEN file_name GLOB '*All_States*GE*' OR file_name GLOB '*lok*sabha*' THEN 'results'
        WHEN regexp_matches(file_name, 'census|Census|pca|PCA') THEN 'census'
        WHEN regexp_matches(file_name, 'affidavit|adr|ADR') THEN 'affidavits'
        WHEN regexp_matches(file_name, 'data_?gov') OR file_name GLOB '*voter*turnout*' THEN 'opendata'
    END AS by_name
    FROM landed_files
)
SELECT file_id, file_name, coalesce(by_name, if(
        ends_with(file_name, '.csv') AND count(*) FILTER (by_name = 'results') OVER () = 0, 'results', NULL
    )) AS kind,
    if(try(decode(content)) IS NULL, 'latin-1', 'utf-8') AS encoding, octet_length(content) AS size_bytes
FROM named
