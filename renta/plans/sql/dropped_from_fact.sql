SELECT id_declaracion, rfc_anon, ejercicio, estadovalidacion, codigo_error_principal FROM quality_keyed WHERE calidad_key IS NULL
