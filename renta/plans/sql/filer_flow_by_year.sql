, filed AS (SELECT rfc_anon, ejercicio, it_aa FROM store_declarations),
years AS (SELECT DISTINCT ejercicio FROM filed),
entered AS (
    SELECT f.ejercicio, f.it_aa, p.rfc_anon IS NOT NULL AS continuing, p.it_aa AS previous,
           EXISTS (SELECT 1 FROM filed e WHERE e.rfc_anon = f.rfc_anon AND e.ejercicio < f.ejercicio) AS earlier
    FROM filed f LEFT JOIN filed p ON p.rfc_anon = f.rfc_anon AND p.ejercicio = f.ejercicio - 1
),
flows AS (
    SELECT ejercicio, count(*) AS filers, count(*) FILTER (WHERE NOT earlier) AS new_filers, count(*) FILTER (WHERE continuing) AS continuing,
           count(*) FILTER (WHERE earlier AND NOT continuing) AS returning,
           sum(it_aa) FILTER (WHERE it_aa IS NOT NULL AND previous IS NOT NULL) AS income,
           sum(previous) FILTER (WHERE it_aa IS NOT NULL AND previous IS NOT NULL) AS previous_income
    FROM entered GROUP BY ejercicio
)
SELECT f.*, (SELECT count(*) FROM filed p WHERE p.ejercicio = f.ejercicio - 1
             AND NOT EXISTS (SELECT 1 FROM filed n WHERE n.rfc_anon = p.rfc_anon AND n.ejercicio = f.ejercicio)) AS stopped,
       income::DOUBLE / nullif(previous_income, 0)::DOUBLE - 1 AS growth
FROM flows f
