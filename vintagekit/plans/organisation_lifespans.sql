-- Stored span, quarters covered, rows and names of each resolved organisation.
SELECT organisation_id, min(year::INT * 4 + quarter::INT) AS first_period,
       max(year::INT * 4 + quarter::INT) AS last_period,
       count(DISTINCT year::INT * 4 + quarter::INT) AS n_quarters, count(*) AS n_rows,
       list_sort(list(DISTINCT organisation_name)) AS names
FROM staff_figures WHERE organisation_id IS NOT NULL GROUP BY organisation_id
