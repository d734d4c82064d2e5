, amounts_of AS (
    SELECT id_declaracion, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (rfc_anon, ejercicio, fechacarga, estadovalidacion) FROM stored_returns)
        ON COLUMNS(* EXCLUDE id_declaracion) INTO NAME column_name VALUE value)
),
broken AS (
    SELECT DISTINCT id_declaracion_fk AS id_declaracion, 2 AS position, 0 AS sub, 'VALOR_INESPERADO' AS code
    FROM stored_errors WHERE codigoerror = 'VALOR_INESPERADO' AND id_declaracion_fk IS NOT NULL
    UNION ALL
    SELECT a.id_declaracion, r.position, 0, 'NEGATIVO_NO_PERMITIDO'
    FROM amounts_of a JOIN column_rules r ON r.column_name = a.column_name WHERE r.non_negative AND a.value < 0
    UNION ALL
    SELECT id_declaracion, (SELECT position FROM column_rules WHERE column_name = 'upaptu_c_aa'), 1, 'INCONSISTENCIA_UPAPTU'
    FROM stored_returns WHERE abs(it_aa - td_aa - upaptu_c_aa) > 0.01
    UNION ALL
    SELECT id_declaracion, (SELECT position FROM column_rules WHERE column_name = 'totes_c_aa'), 1, 'INCONSISTENCIA_TOTES'
    FROM stored_returns
    WHERE abs(coalesce(estec_aa, 0) + coalesce(escine_aa, 0) + coalesce(estea_aa, 0) + coalesce(otroes_aa, 0) - totes_c_aa) > 0.01
)
SELECT s.id_declaracion, s.estadovalidacion AS old_status, CASE WHEN count(b.code) = 0 THEN 'Valido' ELSE 'Invalido' END AS new_status,
       count(b.code) AS n_errors, arg_min(b.code, b.position * 10 + b.sub) AS first_error
FROM stored_returns s LEFT JOIN broken b ON b.id_declaracion = s.id_declaracion
GROUP BY s.id_declaracion, s.estadovalidacion
