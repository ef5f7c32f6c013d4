-- Entity-days on more than one row, and how many differing versions they have.
SELECT location, date, count(*) AS copies,
       count(DISTINCT struct_pack(location, iso_code, date, total_vaccinations, people_vaccinated,
                                  people_fully_vaccinated, total_boosters, daily_vaccinations_raw,
                                  daily_vaccinations, total_vaccinations_per_hundred,
                                  people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
                                  total_boosters_per_hundred)) AS distinct_versions
FROM vax_progress GROUP BY location, date HAVING count(*) > 1
