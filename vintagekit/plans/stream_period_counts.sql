-- Rows per quarter and vintage over the whole store.
SELECT year, quarter, original, count(*) AS n_rows FROM staff_figures GROUP BY year, quarter, original
