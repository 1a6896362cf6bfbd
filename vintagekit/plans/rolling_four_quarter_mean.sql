-- Mean best headcount over the four quarters ending at each quarter.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY organisation_id, CASE WHEN organisation_id IS NULL THEN organisation_name END, year, quarter
        ORDER BY CASE WHEN original = 'Restated' THEN 0 ELSE 1 END, organisation_name, id) AS rn
    FROM staff_figures
), best AS (
    SELECT id, year, quarter, organisation_id, organisation_name, headcount, fte, original,
           year::INT * 4 + quarter::INT AS period
    FROM ranked WHERE rn = 1
), cur AS (SELECT * FROM best WHERE organisation_id IS NOT NULL)
SELECT c.organisation_id, c.year, c.quarter, count(p.headcount)::INT AS n_values, avg(p.headcount) AS mean_headcount
FROM cur c JOIN cur p ON p.organisation_id = c.organisation_id AND p.period BETWEEN c.period - 3 AND c.period
GROUP BY c.organisation_id, c.year, c.quarter
