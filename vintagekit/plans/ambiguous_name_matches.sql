-- Stored names and quarters matching two or more register rows.
WITH r AS (
    SELECT id, name, coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS start_period,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS end_period
    FROM organisation
), k AS (SELECT DISTINCT organisation_name, year, quarter FROM staff_figures)
SELECT k.organisation_name, k.year, k.quarter, count(*) AS n_matches, list_sort(list(r.id)) AS candidate_ids
FROM k JOIN r ON r.name = k.organisation_name
 AND k.year::INT * 4 + k.quarter::INT BETWEEN r.start_period AND r.end_period
GROUP BY 1, 2, 3 HAVING count(*) >= 2
