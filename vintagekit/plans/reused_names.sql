-- Register rows whose name is held by two or more ids.
WITH r AS (
    SELECT id, name, coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS start_period,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS end_period
    FROM organisation
), n AS (SELECT name, count(DISTINCT id) AS n_ids FROM r GROUP BY name HAVING count(DISTINCT id) >= 2)
SELECT r.name, r.id, r.start_period, r.end_period, n.n_ids FROM r JOIN n USING (name)
