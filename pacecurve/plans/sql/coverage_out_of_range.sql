-- Shares below 0 or above 100, once per entity, day and measure.
SELECT DISTINCT location, date, measure, value FROM (
  SELECT location, date, 'first' AS measure, people_vaccinated_per_hundred AS value FROM vax_progress
  UNION ALL
  SELECT location, date, 'full', people_fully_vaccinated_per_hundred FROM vax_progress
) WHERE value IS NOT NULL AND (value < 0 OR value > 100)
