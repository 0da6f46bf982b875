-- Every raw name with its cleaned form; title case is spelled out letter by letter.
WITH raw(source, field, raw_name) AS (
    SELECT 'results', 'state_name', state_name FROM election_results
    UNION ALL SELECT 'results', 'constituency_name', constituency_name FROM election_results
    UNION ALL SELECT 'results', 'candidate_name', candidate_name FROM election_results
    UNION ALL SELECT 'affidavits', 'state_name', state_name FROM candidate_affidavits
    UNION ALL SELECT 'affidavits', 'constituency_name', constituency_name FROM candidate_affidavits
    UNION ALL SELECT 'affidavits', 'candidate_name', candidate_name FROM candidate_affidavits
    UNION ALL SELECT 'census', 'state_name', state_name FROM census_districts
    UNION ALL SELECT 'census', 'district_name', district_name FROM census_districts
), counted AS (
    SELECT *, count(*) AS row_count FROM raw WHERE raw_name IS NOT NULL GROUP BY source, field, raw_name
), stripped AS (
    SELECT *, CASE
        WHEN source = 'results' AND field = 'candidate_name' THEN raw_name
        WHEN source = 'affidavits' AND field = 'candidate_name' THEN replace(regexp_replace(
            regexp_replace(raw_name, '&nbsp;?', ' ', 'gi'),
            '(deposit lost|lost|winner)[\s\v\x{85}\pZ]*$', '', 'i'), '_', ' ')
        WHEN source = 'census'
            THEN replace(regexp_replace(raw_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '_', ' ')
        ELSE replace(raw_name, '_', ' ')
    END AS bare
    FROM counted
), spaced AS (
    SELECT *, CASE source
        WHEN 'results' THEN regexp_replace(bare, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        WHEN 'census' THEN regexp_replace(bare, '[\s\v\x{85}\pZ]+', ' ', 'g')
        ELSE trim(regexp_replace(bare, '[\s\v\x{85}\pZ]+', ' ', 'g'), ' ')
    END AS words
    FROM stripped
), titled AS (
    SELECT *, coalesce(array_to_string(list_transform(range(1, length(words) + 1), lambda i:
        if(i > 1 AND regexp_matches(words[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]'), lower(words[i]), upper(words[i]))
    ), ''), '') AS title
    FROM spaced
)
SELECT source, field, raw_name,
    if(source = 'affidavits' AND field = 'constituency_name', replace(title, ' And ', ' & '), title)
        AS clean_name,
    row_count
FROM titled
