-- Pace to 100 from the newest seven distinct observations of total_boosters_per_hundred:
-- step = (newest - oldest) / (n - 1), weekly_rate = 7 * step,
-- weeks_to_target = ((100 - newest) / step) / 7.
WITH obs AS (
  SELECT DISTINCT location, iso_code, date, total_boosters_per_hundred AS v
  FROM vax_progress WHERE total_boosters_per_hundred IS NOT NULL
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rk FROM obs
  ) WHERE rk <= 7
), agg AS (
  SELECT location,  max(date) AS date, count(*) AS n,
         arg_max(v, date) AS newest, arg_min(v, date) AS oldest
  FROM top GROUP BY location
), step AS (
  SELECT *, (newest - oldest) / NULLIF(CAST(n - 1 AS DOUBLE), 0) AS step FROM agg
)
SELECT location, date, newest AS boosters_pct, step * 7 AS weekly_rate,
       ((100 - newest) / NULLIF(step, 0)) / 7 AS weeks_to_target
FROM step
