-- Organisations valid at 2025 Q4 with the memberships covering that quarter.
WITH o AS (
    SELECT * FROM organisation
    WHERE coalesce(start_year::INT * 4 + start_quarter::INT, 0) <= 8104
      AND coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) >= 8104
), g AS (
    SELECT * FROM group_membership
    WHERE coalesce(start_year::INT * 4 + start_quarter::INT, 0) <= 8104
      AND coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) >= 8104
)
SELECT o.id, o.name, o.type, c.is_core_department, g.departmental_group_id, g.departmental_group_short_name
FROM o LEFT JOIN core_department c ON o.id = c.organisation_id
LEFT JOIN g ON o.id = g.organisation_id
