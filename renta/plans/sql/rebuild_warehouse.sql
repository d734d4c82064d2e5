SELECT * FROM fact_rows
