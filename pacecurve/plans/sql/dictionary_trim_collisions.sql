-- Dictionary keys equal after trimming spaces, with their translations.
SELECT trim(nombre_espanol, ' ') AS key, count(*) AS entries,
       list_sort(list(DISTINCT nombres_pt)) AS "values", min(nombres_pt) AS chosen
FROM label_translations GROUP BY 1 HAVING count(*) >= 2
