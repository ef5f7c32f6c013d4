-- Codes, the NULL code as one group, with more than one distinct name.
SELECT iso3c, list_sort(list(DISTINCT un_name_es) FILTER (WHERE un_name_es IS NOT NULL)) AS names
FROM country_codes GROUP BY iso3c
HAVING count(DISTINCT un_name_es) > 1
