-- Stored names with no organisation id.
SELECT organisation_name, count(*) AS n_rows,
       count(*) FILTER (WHERE original = 'Original') AS n_original,
       count(*) FILTER (WHERE original = 'Restated') AS n_restated,
       min(year::INT * 4 + quarter::INT) AS first_period, max(year::INT * 4 + quarter::INT) AS last_period
FROM staff_figures WHERE organisation_id IS NULL GROUP BY organisation_name
