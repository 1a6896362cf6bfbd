-- Quarters strictly inside each organisation's stored span with no stored row.
WITH p AS (
    SELECT DISTINCT organisation_id, year::INT * 4 + quarter::INT AS period
    FROM staff_figures WHERE organisation_id IS NOT NULL
), span AS (
    SELECT organisation_id, min(period) AS lo, max(period) AS hi FROM p GROUP BY organisation_id
), allp AS (
    SELECT organisation_id, unnest(range(lo + 1, hi)) AS period FROM span
)
SELECT a.organisation_id, ((a.period - 1) // 4)::INT AS year, (a.period - 4 * ((a.period - 1) // 4))::INT AS quarter
FROM allp a ANTI JOIN p ON p.organisation_id = a.organisation_id AND p.period = a.period
