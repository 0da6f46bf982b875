-- The explorer's initials, party class and labels.
SELECT affidavit_id, result_id, census_id, candidate_name, party,
    upper(CASE len(words) WHEN 0 THEN 'C' WHEN 1 THEN words[1][:2] ELSE words[1][1] || words[2][1] END)
        AS initials,
    CASE WHEN party ILIKE '%BJP%' THEN 'bjp' WHEN party ILIKE '%INC%' OR party ILIKE '%CONGRESS%' THEN 'inc'
        WHEN party ILIKE '%AAP%' THEN 'aap' ELSE 'ind' END AS party_class,
    criminal_cases || if(criminal_cases = 1, ' case', ' cases') AS cases_label,
    if(education <> '', education, 'Not Declared') AS education_label,
    if(won = 1, 'WON', 'LOST') AS result_label
FROM (SELECT *, regexp_extract_all(candidate_name, '[^ ]+') AS words FROM gold_candidate_features)
