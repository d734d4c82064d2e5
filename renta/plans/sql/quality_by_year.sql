SELECT y.ejercicio, q.estado_validacion, q.codigo_error_principal, count(*) AS NumeroDeDeclaraciones
FROM fact_rows f JOIN dim_time_rows y USING (tiempo_key) JOIN quality_rows q USING (calidad_key)
GROUP BY ALL ORDER BY y.ejercicio, NumeroDeDeclaraciones DESC, q.codigo_error_principal
