SELECT line_id, CAST(seq AS INTEGER) AS seq, nombrecampo, codigoerror, valorcampoproblematico FROM rule_errors
