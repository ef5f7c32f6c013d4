-- Both wide feeds as long cumulative counts per province, series and day.
WITH cells AS (
  SELECT country_region AS country, province_state AS province, 'cases' AS series,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, CAST(cumulative AS BIGINT) AS cumulative
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
  UNION ALL
  SELECT country_region, province_state, 'deaths',
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE), CAST(cumulative AS BIGINT)
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
)
SELECT series, province, country, date, cumulative FROM cells WHERE date IS NOT NULL
