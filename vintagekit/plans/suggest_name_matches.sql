-- Register names equal to an unresolved stored name after normalising case, spacing, '&' and footnotes.
WITH r AS (
    SELECT id, name, coalesce(start_year::INT * 4 + start_quarter::INT, 0) AS start_period,
           coalesce(end_year::INT * 4 + end_quarter::INT, 2147483647) AS end_period
    FROM organisation
),
k AS (SELECT DISTINCT organisation_name, year, quarter FROM staff_figures WHERE organisation_id IS NULL),
nk AS (SELECT *, lower(trim(regexp_replace(replace(trim(regexp_replace(organisation_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '&', 'and'), '[0-9]+$', ''))) AS nf FROM k),
nr AS (SELECT *, lower(trim(regexp_replace(replace(trim(regexp_replace(name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '&', 'and'), '[0-9]+$', ''))) AS nf FROM r)
SELECT nk.organisation_name, nk.year, nk.quarter, nr.id AS candidate_id, nr.name AS candidate_name
FROM nk JOIN nr ON nk.nf = nr.nf AND nk.year::INT * 4 + nk.quarter::INT BETWEEN nr.start_period AND nr.end_period
