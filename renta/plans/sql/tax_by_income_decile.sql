, tenths AS (
    SELECT y.ejercicio, f.it_aa, f.rfis_c_aa, f.isreje_c_aa,
           ntile(10) OVER (PARTITION BY y.ejercicio ORDER BY f.it_aa, f.declaracion_key) AS decile
    FROM fact_rows f JOIN dim_time_rows y ON y.tiempo_key = f.tiempo_key
    WHERE f.it_aa IS NOT NULL
)
SELECT ejercicio, decile, count(*) AS declarations, min(it_aa) AS min_income, max(it_aa) AS max_income, sum(it_aa) AS income,
       sum(rfis_c_aa) AS taxable_result, sum(isreje_c_aa) AS tax, sum(isreje_c_aa)::DOUBLE / nullif(sum(it_aa), 0)::DOUBLE AS tax_rate
FROM tenths GROUP BY ejercicio, decile
