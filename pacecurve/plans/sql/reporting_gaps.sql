-- Longest run of days between first-dose reports, and where it starts.
WITH d AS (
  SELECT DISTINCT location, date FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
), g AS (
  SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS prev FROM d
)
SELECT location, count(*) AS observations,
       CAST(max(date - prev) AS INTEGER) AS longest_gap,
       arg_min(prev, (-(date - prev), prev)) FILTER (WHERE prev IS NOT NULL) AS gap_start
FROM g GROUP BY location HAVING count(*) >= 2
