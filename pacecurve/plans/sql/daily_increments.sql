-- Absolute day-over-day change of each aligned series; first rows dropped.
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
), rollup AS (
  SELECT entity, series, date, CAST(sum(cumulative) AS BIGINT) AS cumulative
  FROM long WHERE cumulative IS NOT NULL AND cumulative <> 0 GROUP BY entity, series, date
), world AS (
  SELECT 'World' AS entity, series, date, CAST(sum(cumulative) AS BIGINT) AS cumulative
  FROM rollup GROUP BY series, date
), aligned AS (
  SELECT entity, series, date, cumulative,
         CAST(row_number() OVER w AS INTEGER) AS day_index,
         CAST(floor((row_number() OVER w - 1) / 7) + 1 AS INTEGER) AS week_index,
         CAST(round_even(count(*) OVER (PARTITION BY entity, series) / 7, 0) AS INTEGER) AS total_weeks
  FROM (SELECT * FROM rollup UNION ALL SELECT * FROM world)
  WINDOW w AS (PARTITION BY entity, series ORDER BY date)
), daily AS (
  SELECT * FROM (
    SELECT entity, series, date, week_index,
           abs(cumulative - lag(cumulative) OVER (PARTITION BY entity, series ORDER BY date)) AS increment
    FROM aligned) WHERE increment IS NOT NULL
), pooled AS (
  SELECT entity, series, week_index, CAST(sum(increment) AS BIGINT) AS total
  FROM (SELECT *, count(*) OVER (PARTITION BY entity, week_index) AS n FROM daily)
  WHERE n >= 6 GROUP BY entity, series, week_index
)
SELECT entity, series, date, week_index, increment FROM daily
