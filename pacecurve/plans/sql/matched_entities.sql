-- Forecast entities present in the count feed after the name rewrite.
WITH entities AS (
  SELECT DISTINCT location FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
)
SELECT location FROM entities
WHERE location IN (SELECT replace(country_region, 'UV', 'United Veranthia') FROM confirmed_wide)
