SELECT y.ejercicio, CAST(avg(f.ptu_aa) AS DOUBLE) AS Promedio_PTU_Pagada,
       count(DISTINCT f.contribuyente_key) AS NumeroDeEmpresasQuePagaronPTU
FROM fact_rows f JOIN dim_time_rows y USING (tiempo_key) WHERE f.ptu_aa > 0
GROUP BY y.ejercicio ORDER BY y.ejercicio
