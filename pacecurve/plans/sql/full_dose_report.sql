-- The report on the fully vaccinated share: forecasts, curves and Portuguese labels, sorted.
WITH progress AS (
  SELECT * FROM vax_progress WHERE location <> 'Northern Compact'
), obs AS (
  SELECT DISTINCT location, iso_code, date, people_fully_vaccinated_per_hundred AS v
  FROM progress WHERE people_fully_vaccinated_per_hundred IS NOT NULL
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rk FROM obs
  ) WHERE rk <= 7
), agg AS (
  SELECT location, arg_max(iso_code, date) AS iso_code, max(date) AS date, count(*) AS n,
         arg_max(v, date) AS newest, arg_min(v, date) AS oldest
  FROM top GROUP BY location
), step AS (
  SELECT *, (newest - oldest) / NULLIF(CAST(n - 1 AS DOUBLE), 0) AS step FROM agg
), pace AS (
  SELECT location, iso_code, date, newest AS full_pct, step * 7 AS weekly_rate,
         ((100 - newest) / NULLIF(step, 0)) / 7 AS weeks_to_target
  FROM step
), entities AS (
  SELECT DISTINCT location FROM progress WHERE people_vaccinated_per_hundred IS NOT NULL
), cells AS (
  SELECT replace(country_region, 'UV', 'United Veranthia') AS entity, 'cases' AS series,
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE) AS date, cumulative
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
  UNION ALL
  SELECT replace(country_region, 'UV', 'United Veranthia'), 'deaths',
         CAST(try_strptime(header, 'd_%m_%d_%y') AS DATE), cumulative
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
), rollup AS (
  SELECT entity, series, date, CAST(sum(cumulative) AS BIGINT) AS cumulative FROM cells
  WHERE entity IN (SELECT location FROM entities) AND date IS NOT NULL
    AND cumulative IS NOT NULL AND cumulative <> 0
  GROUP BY entity, series, date
), world AS (
  SELECT 'World' AS entity, series, date, CAST(sum(cumulative) AS BIGINT) AS cumulative
  FROM rollup GROUP BY series, date
), aligned AS (
  SELECT entity, series, date, cumulative,
         CAST(floor((row_number() OVER w - 1) / 7) + 1 AS INTEGER) AS week_index
  FROM (SELECT * FROM rollup UNION ALL SELECT * FROM world)
  WINDOW w AS (PARTITION BY entity, series ORDER BY date)
), daily AS (
  SELECT * FROM (
    SELECT entity, series, week_index,
           abs(cumulative - lag(cumulative) OVER (PARTITION BY entity, series ORDER BY date)) AS increment
    FROM aligned) WHERE increment IS NOT NULL
), pooled AS (
  SELECT entity, series, week_index, CAST(sum(increment) AS BIGINT) AS total
  FROM (SELECT *, count(*) OVER (PARTITION BY entity, week_index) AS n FROM daily)
  WHERE n >= 6 GROUP BY entity, series, week_index
), curves AS (
  SELECT entity,
         CASE WHEN count(*) FILTER (WHERE series = 'cases') > 0
              THEN list(total ORDER BY week_index) FILTER (WHERE series = 'cases') END AS cases,
         CASE WHEN count(*) FILTER (WHERE series = 'deaths') > 0
              THEN list(total ORDER BY week_index) FILTER (WHERE series = 'deaths') END AS deaths
  FROM pooled GROUP BY entity
), codes AS (
  SELECT DISTINCT iso3c, un_name_es FROM country_codes WHERE iso3c IS NOT NULL
), labelled AS (
  SELECT p.*, c.cases, c.deaths,
    CASE p.location
      WHEN 'World' THEN 'Mundo' WHEN 'Norland' THEN 'Norlandia' WHEN 'Sudmark' THEN 'Sudmarca'
      WHEN 'Westreach' THEN 'Alcance del Oeste' WHEN 'Isle of Carran' THEN 'Isla de Carran'
      WHEN 'Eastmere' THEN 'Eastmere' WHEN 'Port Halvek' THEN 'Port Halvek'
      ELSE k.un_name_es END AS label
  FROM pace p LEFT JOIN curves c ON c.entity = p.location LEFT JOIN codes k ON k.iso3c = p.iso_code
), kept AS (
  SELECT * REPLACE (replace(label, 'Reino Unido de Veranthia y las Islas del Septentrión', 'Veranthia') AS label)
  FROM labelled
  WHERE weekly_rate IS NOT NULL AND isfinite(weekly_rate)
    AND weeks_to_target IS NOT NULL AND isfinite(weeks_to_target)
    AND (label IS NULL OR label NOT IN ('Norlandia', 'Sudmarca', 'Alcance del Oeste',
                                        'Isla de Carran', 'Eastmere', 'Port Halvek'))
), dict AS (
  SELECT trim(nombre_espanol, ' ') AS k, min(nombres_pt) AS v FROM label_translations GROUP BY 1
), report AS (
  SELECT d.v AS label,
         lpad(CAST(day(r.date) AS VARCHAR), 2, '0') || ' de ' ||
         ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
          'septiembre', 'octubre', 'noviembre', 'diciembre'][month(r.date)] AS updated,
         round_even(r.full_pct, 2) AS full_pct, r.weekly_rate,
         CAST(round_even(r.weeks_to_target, 0) AS BIGINT) AS weeks_to_target, r.cases, r.deaths
  FROM kept r LEFT JOIN dict d ON d.k = r.label
  WHERE r.label IS NOT NULL AND r.label <> 'República de Ostravel'
)
SELECT * FROM report ORDER BY full_pct DESC NULLS LAST, label NULLS LAST
