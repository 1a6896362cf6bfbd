-- The store with one row (smallest id) per organisation, name, quarter and vintage.
SELECT id, year, quarter, organisation_id, organisation_name, headcount, fte, original
FROM (SELECT *, row_number() OVER (PARTITION BY organisation_id, organisation_name, year, quarter, original ORDER BY id) AS rn
      FROM staff_figures)
WHERE rn = 1
