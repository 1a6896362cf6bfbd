-- Original figures with no restatement although the next quarter has an original figure.
WITH q AS (
    SELECT organisation_id, year, quarter, year::INT * 4 + quarter::INT AS period,
           count(*) FILTER (WHERE original = 'Original') AS n_original,
           count(*) FILTER (WHERE original = 'Restated') AS n_restated
    FROM staff_figures WHERE organisation_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.organisation_id, a.year, a.quarter, a.n_original
FROM q a JOIN q b ON b.organisation_id = a.organisation_id AND b.period = a.period + 1
WHERE a.n_original > 0 AND a.n_restated = 0 AND b.n_original > 0
