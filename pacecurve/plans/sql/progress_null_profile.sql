-- Per entity: distinct days, days without each share, first and last day.
WITH d AS (
  SELECT location, date,
         max(CASE WHEN people_vaccinated_per_hundred IS NOT NULL THEN 1 ELSE 0 END) AS f,
         max(CASE WHEN people_fully_vaccinated_per_hundred IS NOT NULL THEN 1 ELSE 0 END) AS u
  FROM vax_progress GROUP BY location, date
)
SELECT location, count(*) AS days, CAST(sum(1 - f) AS BIGINT) AS first_missing,
       CAST(sum(1 - u) AS BIGINT) AS full_missing, min(date) AS first_day, max(date) AS last_day
FROM d GROUP BY location
