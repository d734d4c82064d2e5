SELECT * FROM fact_other_rows
