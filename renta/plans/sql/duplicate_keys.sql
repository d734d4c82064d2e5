SELECT rfc_anon, ejercicio, count(*) AS numero_de_registros
FROM store_declarations GROUP BY rfc_anon, ejercicio HAVING count(*) > 1
