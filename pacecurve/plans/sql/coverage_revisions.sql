-- Days whose first-dose share is below the previous reported day's.
WITH d AS (
  SELECT DISTINCT location, date, people_vaccinated_per_hundred AS value
  FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
), l AS (
  SELECT *, lag(value) OVER (PARTITION BY location ORDER BY date) AS previous FROM d
)
SELECT location, date, value, previous, previous - value AS "drop" FROM l WHERE value < previous
