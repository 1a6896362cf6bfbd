-- Stored figures whose FTE is above their headcount.
SELECT id, year, quarter, organisation_id, organisation_name, original, headcount, fte, fte - headcount AS excess
FROM staff_figures WHERE fte > headcount
