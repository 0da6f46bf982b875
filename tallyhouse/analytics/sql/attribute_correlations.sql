-- The correlation matrix over complete rows; a row of nulls keeps every pair present.
WITH complete AS (
    SELECT row_number() OVER () AS line, COLUMNS('criminal_cases$|^total_|^vote_share$|^won$')::DOUBLE
    FROM affidavit_outcomes
    WHERE position IS NOT NULL AND total_assets IS NOT NULL AND total_liabilities IS NOT NULL
        AND vote_share IS NOT NULL
    UNION ALL BY NAME SELECT 0 AS line
), cells AS (
    SELECT * FROM complete UNPIVOT INCLUDE NULLS (amount FOR attribute IN (COLUMNS(* EXCLUDE line)))
)
SELECT x.attribute AS column_x, y.attribute AS column_y, count(x.amount) AS n,
    nullif(corr(x.amount, y.amount), 'NaN'::DOUBLE) AS r
FROM cells x JOIN cells y USING (line)
GROUP BY 1, 2
