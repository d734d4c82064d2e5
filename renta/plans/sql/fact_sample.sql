SELECT f.declaracion_key, t.rfc_anon, y.ejercicio, q.estado_validacion, q.codigo_error_principal,
       f.it_aa, f.td_aa, f.upaptu_c_aa
FROM fact_rows f JOIN dim_taxpayer_rows t USING (contribuyente_key) JOIN dim_time_rows y USING (tiempo_key)
JOIN quality_rows q USING (calidad_key)
ORDER BY y.ejercicio, f.declaracion_key LIMIT 20
