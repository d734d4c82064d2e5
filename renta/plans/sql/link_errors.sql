SELECT errorid, line_id, codigoerror, id_declaracion_fk FROM added_errors
