-- Pairs of an organisation's memberships sharing a period, earlier (by start, end, group) on the left.
WITH m AS (
    SELECT organisation_id, departmental_group_id,
           coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS start_period,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS end_period
    FROM group_membership
), o AS (
    SELECT *, row_number() OVER (PARTITION BY organisation_id ORDER BY start_period, end_period, departmental_group_id) AS k
    FROM m
)
SELECT a.organisation_id, a.departmental_group_id AS left_group_id, b.departmental_group_id AS right_group_id,
       greatest(a.start_period, b.start_period) AS overlap_start, least(a.end_period, b.end_period) AS overlap_end
FROM o a JOIN o b ON a.organisation_id = b.organisation_id AND a.k < b.k
WHERE greatest(a.start_period, b.start_period) <= least(a.end_period, b.end_period)
