-- Best headcount against the same organisation's best headcount 1 quarter(s) earlier.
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
SELECT c.organisation_id, c.year, c.quarter, c.headcount, p.headcount AS previous_headcount,
       c.headcount - p.headcount AS change,
       CASE WHEN p.headcount <> 0 THEN (c.headcount - p.headcount)::DOUBLE / p.headcount END AS change_ratio
FROM cur c LEFT JOIN cur p ON p.organisation_id = c.organisation_id AND p.period = c.period - 1
