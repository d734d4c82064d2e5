SELECT tiempo_key, ejercicio FROM dim_time_rows
