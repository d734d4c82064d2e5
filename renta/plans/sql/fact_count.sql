SELECT count(*) AS total_hechos FROM fact_rows
