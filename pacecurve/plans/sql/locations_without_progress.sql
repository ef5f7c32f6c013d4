-- Entities in only one of the locations feed and the progress feed.
SELECT DISTINCT location, 'no_progress' AS side FROM vax_locations
WHERE location NOT IN (SELECT location FROM vax_progress)
UNION ALL
SELECT DISTINCT location, 'no_metadata' FROM vax_progress
WHERE location NOT IN (SELECT location FROM vax_locations)
