-- Best figure per organisation and quarter; NULL-id rows grouped by name instead of collapsed.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY organisation_id, CASE WHEN organisation_id IS NULL THEN organisation_name END, year, quarter
        ORDER BY CASE WHEN original = 'Restated' THEN 0 ELSE 1 END, organisation_name, id) AS rn
    FROM staff_figures
), best AS (
    SELECT id, year, quarter, organisation_id, organisation_name, headcount, fte, original,
           year::INT * 4 + quarter::INT AS period
    FROM ranked WHERE rn = 1
)
SELECT id, year, quarter, organisation_id, organisation_name, headcount, fte, original FROM best
