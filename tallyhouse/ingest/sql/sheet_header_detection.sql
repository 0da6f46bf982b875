-- The header row of each census sheet.
WITH scores AS (
    SELECT sheet_id, row_no, count(DISTINCT cell)::INT AS score
    FROM (SELECT sheet_id, row_no, unnest(cells) AS cell FROM census_sheets WHERE row_no BETWEEN 0 AND 7)
    WHERE cell IN (SELECT header FROM header_aliases WHERE source = 'census')
    GROUP BY sheet_id, row_no
), chosen AS (
    SELECT sheet_id,
        coalesce(min(row_no) FILTER (score >= 5), first(row_no ORDER BY score DESC, row_no)) AS row_no
    FROM scores GROUP BY sheet_id
)
SELECT s.sheet_id, coalesce(h.row_no, 0) AS header_row, coalesce(h.score, 0) AS score,
    (h.score >= 5) IS TRUE AS confident, count(*) FILTER (s.row_no > coalesce(h.row_no, 0)) AS data_rows
FROM census_sheets s LEFT JOIN (SELECT * FROM chosen JOIN scores USING (sheet_id, row_no)) h USING (sheet_id)
GROUP BY s.sheet_id, h.row_no, h.score
