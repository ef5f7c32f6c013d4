-- First-dose forecast, vaccines, and the full-dose forecast of the same latest day.
WITH obs AS (
  SELECT DISTINCT location, iso_code, date, people_vaccinated_per_hundred AS v
  FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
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
  SELECT location, iso_code, date, newest AS first_pct, n, oldest, step * 7 AS weekly_rate,
         ((100 - newest) / NULLIF(step, 0)) / 7 AS weeks_to_target
  FROM step
), fobs AS (
  SELECT DISTINCT location, iso_code, date, people_fully_vaccinated_per_hundred AS v
  FROM vax_progress WHERE people_fully_vaccinated_per_hundred IS NOT NULL
), ftop AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rk FROM fobs
  ) WHERE rk <= 7
), fagg AS (
  SELECT location, arg_max(iso_code, date) AS iso_code, max(date) AS date, count(*) AS n,
         arg_max(v, date) AS newest, arg_min(v, date) AS oldest
  FROM ftop GROUP BY location
), fstep AS (
  SELECT *, (newest - oldest) / NULLIF(CAST(n - 1 AS DOUBLE), 0) AS step FROM fagg
), full_pace AS (
  SELECT location, iso_code, date, newest AS full_pct, step * 7 AS full_weekly_rate,
         ((100 - newest) / NULLIF(step, 0)) / 7 AS full_weeks
  FROM fstep
), locs AS (
  SELECT DISTINCT location, iso_code, vaccines FROM vax_locations
)
SELECT p.location, p.iso_code, p.date, l.vaccines, p.first_pct,
       p.weekly_rate AS first_weekly_rate, p.weeks_to_target AS first_weeks,
       f.full_pct, f.full_weekly_rate, f.full_weeks
FROM pace p
LEFT JOIN locs l ON l.location = p.location AND l.iso_code IS NOT DISTINCT FROM p.iso_code
LEFT JOIN full_pace f ON f.location = p.location AND f.iso_code IS NOT DISTINCT FROM p.iso_code
                     AND f.date = p.date
