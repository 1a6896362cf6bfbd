-- Groups of stored rows with equal organisation, name, quarter and vintage (NULL ids equal).
SELECT organisation_id, organisation_name, year, quarter, original, count(*) AS copies,
       count(DISTINCT (headcount, fte)) = 1 AS same_values
FROM (SELECT organisation_id, organisation_name, year, quarter, original,
             coalesce(headcount::VARCHAR, '<null>') AS headcount, coalesce(fte::VARCHAR, '<null>') AS fte
      FROM staff_figures)
GROUP BY organisation_id, organisation_name, year, quarter, original
HAVING count(*) > 1
