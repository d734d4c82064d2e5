, reported AS (
    SELECT q.*, coalesce(d.logid, 0) AS logid FROM quality_keyed q LEFT JOIN added_declarations d ON d.id_declaracion = q.id_declaracion
    WHERE q.calidad_key IS NOT NULL
)
SELECT r.file_id, r.logid, f.ejercicio, count(*) FILTER (WHERE f.logid = r.logid) AS added, count(*) AS NumeroDeDeclaraciones,
       sum(f.it_aa) AS TotalIngresosAcumulables, sum(f.rfis_c_aa) AS TotalResultadoFiscal,
       avg(f.ptu_aa::DOUBLE) FILTER (WHERE f.ptu_aa > 0) AS Promedio_PTU_Pagada,
       count(DISTINCT f.rfc_anon) FILTER (WHERE f.ptu_aa > 0) AS NumeroDeEmpresasQuePagaronPTU
FROM runs r JOIN reported f ON f.logid <= r.logid
GROUP BY r.file_id, r.logid, f.ejercicio
