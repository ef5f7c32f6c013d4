-- Forecast entities missing from the count feed, before and after the rewrite.
WITH entities AS (
  SELECT DISTINCT location FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
)
SELECT 'before' AS stage, location FROM entities
WHERE location NOT IN (SELECT country_region FROM confirmed_wide)
UNION ALL
SELECT 'after', location FROM entities
WHERE location NOT IN (SELECT replace(country_region, 'UV', 'United Veranthia') FROM confirmed_wide)
