-- Each province's share of its country's latest confirmed total.
WITH cells AS (
  SELECT country_region AS country, province_state AS province,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, cumulative
  FROM confirmed_wide UNPIVOT (cumulative FOR header IN (COLUMNS('^d_')))
), last AS (
  SELECT country, province, CAST(arg_max(cumulative, date) AS BIGINT) AS last
  FROM cells WHERE date IS NOT NULL GROUP BY country, province
), rows AS (
  SELECT w.country_region AS country, w.province_state AS province, coalesce(l.last, 0) AS last
  FROM confirmed_wide w
  LEFT JOIN last l ON l.country = w.country_region AND l.province IS NOT DISTINCT FROM w.province_state
)
SELECT country, province, last,
       CAST(last AS DOUBLE) / NULLIF(CAST(sum(last) OVER (PARTITION BY country) AS DOUBLE), 0) AS share
FROM rows
