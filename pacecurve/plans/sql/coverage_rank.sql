-- Competition rank of the latest first-dose share, highest first.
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
)
SELECT location, first_pct, CAST(rank() OVER (ORDER BY first_pct DESC) AS INTEGER) AS rank
FROM pace ORDER BY rank, location
