-- First day each share reached 50 and 70 per hundred.
WITH m AS (
  SELECT location, date, 'first' AS measure, people_vaccinated_per_hundred AS v FROM vax_progress
  UNION ALL
  SELECT location, date, 'full', people_fully_vaccinated_per_hundred FROM vax_progress
), t AS (SELECT unnest([50, 70]) AS threshold)
SELECT location, measure, CAST(threshold AS INTEGER) AS threshold, min(date) AS reached
FROM m, t WHERE v >= threshold
GROUP BY location, measure, threshold
