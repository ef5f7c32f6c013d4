-- The code list without all-empty rows (both of its columns have values here).
SELECT iso3c, un_name_es FROM country_codes WHERE iso3c IS NOT NULL OR un_name_es IS NOT NULL
