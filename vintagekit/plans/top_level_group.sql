-- Walk each organisation up its open-ended group memberships; a revisit other than a self-group is NULL.
WITH RECURSIVE cur AS (
    SELECT organisation_id, min(departmental_group_id) AS grp FROM group_membership
    WHERE end_year IS NULL OR end_quarter IS NULL GROUP BY organisation_id
), walk(start_id, node, steps, path, done, cyc) AS (
    SELECT o.id, o.id, 0, [o.id], false, false FROM organisation o
    UNION ALL
    SELECT w.start_id, c.grp, w.steps + 1, list_append(w.path, c.grp), false, list_contains(w.path, c.grp)
    FROM walk w JOIN cur c ON c.organisation_id = w.node
    WHERE NOT w.cyc AND c.grp <> w.node
), last AS (
    SELECT start_id, arg_max(node, steps) AS node, max(steps) AS steps, bool_or(cyc) AS cyc
    FROM walk GROUP BY start_id
)
SELECT o.id AS organisation_id, CASE WHEN l.cyc THEN NULL ELSE l.node END AS top_group_id,
       CASE WHEN l.cyc THEN NULL ELSE l.steps END::INT AS steps
FROM organisation o JOIN last l ON l.start_id = o.id
