-- Newest seven distinct days with a first-dose share per entity; copies once.
WITH obs AS (
  SELECT DISTINCT location, iso_code, date, people_vaccinated_per_hundred AS first_pct
  FROM vax_progress WHERE people_vaccinated_per_hundred IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY date DESC) AS INTEGER) AS rank
  FROM obs
)
SELECT location, iso_code, date, first_pct, rank FROM ranked WHERE rank <= 7
