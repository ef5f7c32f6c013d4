-- The deduplicated progress feed without the excluded aggregate, with vaccines.
WITH p AS (
  SELECT DISTINCT location, iso_code, date, people_vaccinated_per_hundred AS first_pct,
         people_fully_vaccinated_per_hundred AS full_pct
  FROM vax_progress
  WHERE location <> 'Northern Compact' AND location IS NOT NULL AND date IS NOT NULL
), locs AS (SELECT DISTINCT location, iso_code, vaccines FROM vax_locations)
SELECT p.*, l.vaccines FROM p
LEFT JOIN locs l ON l.location = p.location AND l.iso_code IS NOT DISTINCT FROM p.iso_code
