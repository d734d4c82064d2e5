SELECT line_id, file_id, rfc AS rfc_anon, yr AS ejercicio, CAST(rule_errors AS INTEGER) AS rule_errors, outcome FROM outcomes
