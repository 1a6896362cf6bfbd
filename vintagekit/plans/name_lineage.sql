-- Predecessor: other id of the same name with the latest end before this start (ties: smaller id); walk to the root.
WITH RECURSIVE r AS (
    SELECT id, name, coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS start_period,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS end_period
    FROM organisation
), p AS (
    SELECT b.id, arg_min(a.id, (-a.end_period, a.id)) AS pred
    FROM r b JOIN r a ON a.name = b.name AND a.id <> b.id AND a.end_period < b.start_period
    GROUP BY b.id
), walk(start_id, node, steps, path, cyc) AS (
    SELECT id, id, 0, [id], false FROM r
    UNION ALL
    SELECT w.start_id, p.pred, w.steps + 1, list_append(w.path, p.pred), list_contains(w.path, p.pred)
    FROM walk w JOIN p ON p.id = w.node WHERE NOT w.cyc
), last AS (
    SELECT start_id, arg_max(node, steps) AS node, max(steps) AS steps, bool_or(cyc) AS cyc FROM walk GROUP BY start_id
)
SELECT r.id, r.name, CASE WHEN l.cyc THEN NULL ELSE l.node END AS lineage_root,
       CASE WHEN l.cyc THEN NULL ELSE l.steps END::INT AS position
FROM r JOIN last l ON l.start_id = r.id
