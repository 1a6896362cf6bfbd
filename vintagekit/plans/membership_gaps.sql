-- Stored rows of organisations with memberships, none covering the row's quarter.
WITH m AS (
    SELECT organisation_id, coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS lo,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS hi
    FROM group_membership
), f AS (
    SELECT organisation_id, year::INT * 4 + quarter::INT AS period FROM staff_figures
    WHERE organisation_id IN (SELECT organisation_id FROM m)
)
SELECT organisation_id, count(*) AS n_rows, min(period) AS first_period, max(period) AS last_period
FROM f WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.organisation_id = f.organisation_id AND f.period BETWEEN m.lo AND m.hi)
GROUP BY organisation_id
