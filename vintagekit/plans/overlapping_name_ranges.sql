-- Same-name organisation pairs with overlapping validity.
WITH r AS (
    SELECT id, name, coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS start_period,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS end_period
    FROM organisation
)
SELECT a.name, a.id AS left_id, b.id AS right_id, greatest(a.start_period, b.start_period) AS overlap_start,
       least(a.end_period, b.end_period) AS overlap_end
FROM r a JOIN r b ON a.name = b.name AND a.id < b.id
WHERE greatest(a.start_period, b.start_period) <= least(a.end_period, b.end_period)
