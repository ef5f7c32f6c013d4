-- Signed change of each feed country's daily total from the previous calendar day.
WITH cells AS (
  SELECT country_region AS country, province_state AS province, 'cases' AS series,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, CAST(cumulative AS BIGINT) AS cumulative
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
  UNION ALL
  SELECT country_region, province_state, 'deaths',
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE), CAST(cumulative AS BIGINT)
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
), totals AS (
  SELECT country, series, date, CAST(sum(cumulative) AS BIGINT) AS total
  FROM cells WHERE cumulative IS NOT NULL AND date IS NOT NULL GROUP BY country, series, date
), daily AS (
  SELECT t.country, t.series, t.date, t.total - p.total AS new
  FROM totals t JOIN totals p ON p.country = t.country AND p.series = t.series
                             AND p.date = t.date - INTERVAL 1 DAY
)
SELECT * FROM daily
