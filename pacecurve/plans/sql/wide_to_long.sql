-- Long cumulative counts of both feeds for entities with a first-dose share.
WITH entities AS (
  SELECT DISTINCT location FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
), cells AS (
  SELECT replace(country_region, 'UV', 'United Veranthia') AS entity, 'cases' AS series,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, cumulative
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
  UNION ALL
  SELECT replace(country_region, 'UV', 'United Veranthia'), 'deaths',
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE), cumulative
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
), long AS (
  SELECT entity, series, date, CAST(cumulative AS BIGINT) AS cumulative FROM cells
  WHERE entity IN (SELECT location FROM entities) AND date IS NOT NULL
)
SELECT entity, series, date, cumulative FROM long
