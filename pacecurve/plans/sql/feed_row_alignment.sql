-- Province rows of one count feed that the other lacks, NULL provinces equal.
WITH c AS (SELECT DISTINCT province_state AS province, country_region AS country FROM confirmed_wide),
     d AS (SELECT DISTINCT province_state AS province, country_region AS country FROM deaths_wide)
SELECT province, country, 'deaths_wide' AS missing_from FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.country = c.country AND d.province IS NOT DISTINCT FROM c.province)
UNION ALL
SELECT province, country, 'confirmed_wide' FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.country = d.country AND c.province IS NOT DISTINCT FROM d.province)
