-- Most recent best figure of each resolved organisation.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY organisation_id, CASE WHEN organisation_id IS NULL THEN organisation_name END, year, quarter
        ORDER BY CASE WHEN original = 'Restated' THEN 0 ELSE 1 END, organisation_name, id) AS rn
    FROM staff_figures
), best AS (
    SELECT id, year, quarter, organisation_id, organisation_name, headcount, fte, original,
           year::INT * 4 + quarter::INT AS period
    FROM ranked WHERE rn = 1
), r AS (
    SELECT *, row_number() OVER (PARTITION BY organisation_id ORDER BY period DESC) AS k
    FROM best WHERE organisation_id IS NOT NULL
)
SELECT organisation_id, id, year, quarter, organisation_name, headcount, fte, original FROM r WHERE k = 1
