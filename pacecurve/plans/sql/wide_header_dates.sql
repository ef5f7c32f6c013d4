-- Every non-id column of the confirmed feed with its position and date.
SELECT column_name AS header, CAST(row_number() OVER () AS INTEGER) AS position,
       CAST(try_strptime(column_name, 'd_%m_%d_%y') AS DATE) AS date
FROM (DESCRIBE confirmed_wide)
WHERE column_name NOT IN ('province_state', 'country_region', 'lat', 'lon')
