-- Per quarter: pairs, revised pairs, mean absolute and net headcount revision.
WITH pick AS (
    SELECT *, row_number() OVER (PARTITION BY organisation_id, year, quarter, original ORDER BY organisation_name, id) AS rn
    FROM staff_figures WHERE organisation_id IS NOT NULL AND original IN ('Original', 'Restated')
), rev AS (
    SELECT o.organisation_id, o.year, o.quarter, o.headcount AS original_headcount, r.headcount AS restated_headcount,
           r.headcount - o.headcount AS headcount_revision, o.fte AS original_fte, r.fte AS restated_fte,
           r.fte - o.fte AS fte_revision
    FROM pick o JOIN pick r
      ON o.organisation_id = r.organisation_id AND o.year = r.year AND o.quarter = r.quarter
    WHERE o.rn = 1 AND r.rn = 1 AND o.original = 'Original' AND r.original = 'Restated'
)
SELECT year, quarter, count(*) AS n_pairs,
       count(*) FILTER (WHERE headcount_revision IS NOT NULL AND headcount_revision <> 0) AS n_revised,
       avg(abs(headcount_revision)) AS mean_abs_headcount_revision,
       sum(headcount_revision)::BIGINT AS net_headcount_revision
FROM rev GROUP BY year, quarter
