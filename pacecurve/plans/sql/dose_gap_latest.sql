-- Newest first-dose and full-dose shares per entity and their difference.
WITH f AS (
  SELECT location, max(date) AS first_date, arg_max(people_vaccinated_per_hundred, date) AS first_pct
  FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL GROUP BY location
), u AS (
  SELECT location, max(date) AS full_date, arg_max(people_fully_vaccinated_per_hundred, date) AS full_pct
  FROM vax_progress WHERE people_fully_vaccinated_per_hundred IS NOT NULL GROUP BY location
)
SELECT f.location, first_date, first_pct, full_date, full_pct, first_pct - full_pct AS gap
FROM f JOIN u ON u.location = f.location
