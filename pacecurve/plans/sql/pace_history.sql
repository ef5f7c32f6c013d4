-- The first-dose forecast on every observed day from the seven newest
-- distinct observations up to that day.
WITH obs AS (
  SELECT DISTINCT location, date, people_vaccinated_per_hundred AS v
  FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
), win AS (
  SELECT location, date, v,
         count(*) OVER w AS n, first_value(v) OVER w AS oldest
  FROM obs
  WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), step AS (
  SELECT *, (v - oldest) / NULLIF(CAST(n - 1 AS DOUBLE), 0) AS step FROM win
)
SELECT location, date, v AS first_pct, step * 7 AS weekly_rate,
       ((100 - v) / NULLIF(step, 0)) / 7 AS weeks_to_target
FROM step
