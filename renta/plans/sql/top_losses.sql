SELECT t.rfc_anon, CAST(sum(f.pfe_c_aa) AS DECIMAL(30,4)) AS TotalPerdidaFiscal_2015
FROM fact_rows f JOIN dim_taxpayer_rows t USING (contribuyente_key) JOIN dim_time_rows y USING (tiempo_key)
WHERE y.ejercicio = 2015 AND f.pfe_c_aa > 0
GROUP BY t.rfc_anon ORDER BY TotalPerdidaFiscal_2015 DESC, t.rfc_anon LIMIT 5
