-- Every party spelling with its standard name and use.
WITH uses AS (
    SELECT party AS raw_party, true AS in_results FROM election_results
    UNION ALL SELECT party, false FROM candidate_affidavits
), counted AS (
    SELECT raw_party, regexp_replace(raw_party, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS bare,
        count(*) FILTER (in_results) AS result_rows, count(*) FILTER (NOT in_results) AS affidavit_rows
    FROM uses WHERE raw_party IS NOT NULL GROUP BY raw_party
)
SELECT raw_party, coalesce(a.party, bare) AS party, a.party IS NOT NULL AS mapped, result_rows, affidavit_rows
FROM counted LEFT JOIN party_aliases a ON bare = a.alias
