SELECT codigoerror, count(*) AS frecuencia
FROM store_errors WHERE logid_fk = (SELECT max(logid) FROM store_log)
GROUP BY codigoerror ORDER BY frecuencia DESC, codigoerror NULLS FIRST
