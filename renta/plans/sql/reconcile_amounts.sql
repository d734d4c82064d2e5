, every AS (
    SELECT q.ejercicio, CASE WHEN q.calidad_key IS NULL THEN 'dropped' ELSE 'reported' END AS fate,
           q.id_declaracion <= (SELECT coalesce(max(id_declaracion), 0) FROM stored_returns) AS old, q.it_aa, q.rfis_c_aa
    FROM quality_keyed q
    UNION ALL
    SELECT o.yr, o.outcome, false, s.it_aa, s.rfis_c_aa
    FROM outcomes o LEFT JOIN line_stored s ON s.line_id = o.line_id WHERE o.outcome IN ('duplicate', 'rejected')
)
SELECT ejercicio, fate, count(*) FILTER (WHERE old) AS stored_before, count(*) FILTER (WHERE NOT old) AS lines,
       sum(it_aa) AS income, sum(rfis_c_aa) AS taxable_result
FROM every GROUP BY ejercicio, fate
