-- Falls of a province's running total between consecutive non-missing days.
WITH cells AS (
  SELECT 'cases' AS series, country_region AS country, province_state AS province,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, CAST(cumulative AS BIGINT) AS v
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
  UNION ALL
  SELECT 'deaths', country_region, province_state,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE), CAST(cumulative AS BIGINT)
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
), s AS (
  SELECT series, country, province, date, v,
         lag(v) OVER (PARTITION BY series, country, province ORDER BY date) AS prev
  FROM cells WHERE v IS NOT NULL AND date IS NOT NULL
)
SELECT series, country, province, count(*) AS falls, max(prev - v) AS largest_fall
FROM s WHERE v < prev GROUP BY series, country, province
