-- The three feed names most like each entity without counts, from all pairs.
-- levenshtein counts bytes here, so each accented letter is first exchanged for a single one.
WITH missing AS (
  SELECT DISTINCT location FROM vax_progress
  WHERE people_vaccinated_per_hundred IS NOT NULL
    AND location NOT IN (SELECT replace(country_region, 'UV', 'United Veranthia') FROM confirmed_wide)
), feed AS (
  SELECT DISTINCT replace(country_region, 'UV', 'United Veranthia') AS suggestion FROM confirmed_wide
), pairs AS (
  SELECT location, suggestion, lower(location) AS a, lower(suggestion) AS b FROM missing, feed
), runs AS (
  SELECT *,
    list_distinct([substring(a, i, 3) FOR i IN range(1, greatest(length(a) - 2, 1) + 1)]) AS x,
    list_distinct([substring(b, i, 3) FOR i IN range(1, greatest(length(b) - 2, 1) + 1)]) AS y
  FROM pairs
), scored AS (
  SELECT location, suggestion, len(list_intersect(x, y)) / least(len(x), len(y)) AS score,
         levenshtein(translate(a, 'áàâãäéèêëíìîïóòôõöúùûüñç', '0123456789!#$%&*+=?@^_~|<>'),
                     translate(b, 'áàâãäéèêëíìîïóòôõöúùûüñç', '0123456789!#$%&*+=?@^_~|<>')) AS edits
  FROM runs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY score DESC, edits, suggestion) AS rank
  FROM scored WHERE score > 0
)
SELECT location, CAST(rank AS INTEGER) AS rank, suggestion, score, CAST(edits AS INTEGER) AS edits,
       suggestion IN (SELECT location FROM vax_progress) AS taken
FROM ranked WHERE rank <= 3
