SELECT y.ejercicio, CAST(sum(f.it_aa) AS DECIMAL(30,4)) AS TotalIngresosAcumulables,
       CAST(sum(f.rfis_c_aa) AS DECIMAL(30,4)) AS TotalResultadoFiscal
FROM fact_rows f JOIN dim_time_rows y USING (tiempo_key) GROUP BY y.ejercicio ORDER BY y.ejercicio
