SELECT e.codigoerror, e.ejercicio_ref AS ejercicio, count(*) AS errors,
       (SELECT count(*) FROM store_declarations d WHERE d.ejercicio = e.ejercicio_ref) AS declarations,
       1000.0::DOUBLE * count(*) / nullif((SELECT count(*) FROM store_declarations d WHERE d.ejercicio = e.ejercicio_ref), 0) AS errors_per_1000
FROM (SELECT codigoerror, ejercicio_ref FROM stored_errors UNION ALL SELECT codigoerror, ejercicio_ref FROM added_errors) e
GROUP BY e.codigoerror, e.ejercicio_ref
