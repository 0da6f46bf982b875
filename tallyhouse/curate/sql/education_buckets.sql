-- Every declared education with its level.
SELECT education, CASE
    WHEN regexp_matches(lower(education), 'post[ -]?graduate|pg|m\.a|m\.sc|m\.com|mba|m\.b\.a|m\.tech')
        THEN 'Post Graduate'
    WHEN regexp_matches(lower(education), 'ph\.?d|doctorate') THEN 'Doctorate'
    WHEN regexp_matches(lower(education), 'graduate|b\.(a|sc|com|tech|e)|llb|l\.l\.b') THEN 'Graduate'
    WHEN regexp_matches(lower(education), '12th pass|intermediate|higher secondary|hsc|10\+2')
        THEN '12th Pass'
    WHEN regexp_matches(lower(education), '10th pass|matriculate|sslc|secondary|high school') THEN '10th Pass'
    WHEN regexp_matches(lower(education), '[58]th pass') THEN 'Below 10th'
    WHEN regexp_matches(lower(education), 'illiterate|not literate') THEN 'Illiterate'
    ELSE 'Others'
END AS bucket, count(*) AS row_count
FROM candidate_affidavits
GROUP BY education
