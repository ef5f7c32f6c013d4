-- Every progress row with the vaccines of its (location, code), NULL codes matching.
WITH locs AS (SELECT DISTINCT location, iso_code, vaccines FROM vax_locations)
SELECT p.location, p.iso_code, p.date, p.people_vaccinated_per_hundred,
       p.people_fully_vaccinated_per_hundred, l.vaccines
FROM vax_progress p
LEFT JOIN locs l ON l.location = p.location AND l.iso_code IS NOT DISTINCT FROM p.iso_code
