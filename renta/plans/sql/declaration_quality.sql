SELECT id_declaracion, estadovalidacion, first_errorid, codigo_error_principal, calidad_key FROM quality_keyed
