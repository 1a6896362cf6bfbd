-- Stored totals against the sum of the other rows per quarter and vintage.
SELECT year, quarter, original,
       count(*) FILTER (WHERE organisation_name = 'Total employment') AS n_total_rows,
       sum(headcount) FILTER (WHERE organisation_name = 'Total employment')::BIGINT AS total_headcount,
       count(*) FILTER (WHERE organisation_name <> 'Total employment') AS n_part_rows,
       sum(headcount) FILTER (WHERE organisation_name <> 'Total employment')::BIGINT AS parts_headcount
FROM staff_figures GROUP BY year, quarter, original
