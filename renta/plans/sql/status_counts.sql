SELECT estadovalidacion, count(*) AS total_declaraciones
FROM store_declarations
WHERE estadovalidacion = 'Valido'
   OR id_declaracion IN (SELECT id_declaracion_fk FROM store_errors WHERE logid_fk = 2 AND id_declaracion_fk IS NOT NULL)
GROUP BY estadovalidacion
