-- Rows per quarter over the store's whole span, zeros for empty quarters.
WITH c AS (
    SELECT year::INT * 4 + quarter::INT AS period, count(*) AS n_rows,
           count(*) FILTER (WHERE original = 'Original') AS n_original,
           count(*) FILTER (WHERE original = 'Restated') AS n_restated
    FROM staff_figures WHERE year IS NOT NULL AND quarter IS NOT NULL GROUP BY 1
), s AS (SELECT unnest(range(min(period), max(period) + 1)) AS period FROM c)
SELECT ((s.period - 1) // 4)::INT AS year, (s.period - 4 * ((s.period - 1) // 4))::INT AS quarter,
       coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_original, 0) AS n_original, coalesce(c.n_restated, 0) AS n_restated
FROM s LEFT JOIN c ON c.period = s.period
