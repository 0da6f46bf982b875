-- The paging totals of six saved requests.
WITH requests(request, page, per_page) AS (
    VALUES ('all', 1::BIGINT, 50), ('blank', 1, 50), ('filtered', 2, 25), ('searched', 1, 200), ('no_match', 1, 50),
        ('past_end', 1000000000, 200)
), kept AS (
    SELECT count(affidavit_id) AS unfiltered,
        count(affidavit_id) FILTER (party = 'IND' AND year = 2019) AS filtered,
        count(affidavit_id) FILTER (state_name = 'Varundesh'
            AND (regexp_matches(candidate_name, 'pur|van', 'i') OR regexp_matches(constituency_name, 'pur|van', 'i'))
        ) AS searched,
        count(affidavit_id) FILTER (party = 'IND' AND year = 1900) AS no_match,
        count(affidavit_id) FILTER (party = 'IND') AS past_end
    FROM gold_candidate_features
), counted AS (
    SELECT request, page, per_page, CASE request
        WHEN 'filtered' THEN filtered
        WHEN 'searched' THEN searched
        WHEN 'no_match' THEN no_match
        WHEN 'past_end' THEN past_end
        ELSE unfiltered END AS total
    FROM requests CROSS JOIN kept
)
SELECT *, ceil(total / per_page)::BIGINT AS total_pages,
    least(greatest(total - (page - 1) * per_page, 0), per_page)::INT AS page_rows
FROM counted
