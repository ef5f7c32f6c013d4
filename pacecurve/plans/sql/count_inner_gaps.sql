-- Zero or missing day cells after each province series' onset.
WITH cells AS (
  SELECT 'cases' AS series, country_region AS country, province_state AS province,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, CAST(cumulative AS BIGINT) AS v
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
  UNION ALL
  SELECT 'deaths', country_region, province_state,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE), CAST(cumulative AS BIGINT)
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
), o AS (
  SELECT series, country, province, min(date) AS onset FROM cells
  WHERE v > 0 AND date IS NOT NULL GROUP BY series, country, province
)
SELECT o.series, o.country, o.province, o.onset,
       count(c.date) FILTER (WHERE c.date > o.onset AND (c.v IS NULL OR c.v = 0)) AS gaps
FROM o JOIN cells c ON c.series = o.series AND c.country = o.country
                   AND c.province IS NOT DISTINCT FROM o.province
WHERE c.date IS NOT NULL
GROUP BY o.series, o.country, o.province, o.onset
