-- Loading every incoming file, in arrival order, against the prior store,
-- stated with window functions over the whole input: DuckDB SQL, used to test
-- the Spark load.  Each step is a named subquery; the report files select from them.
files AS (
    SELECT file_id, source_file, expected_year, header_text,
           row_number() OVER (ORDER BY received_at, file_id) AS file_rank
    FROM return_files
),
runs AS (
    SELECT f.*, (SELECT coalesce(max(logid), 0) FROM load_log) + f.file_rank AS logid
    FROM files f
),
contract AS (
    SELECT position, column_name, non_negative,
           column_name IN ('rfc_anon', 'ejercicio') AS is_key
    FROM column_rules
),
cells AS (
    SELECT u.line_id, u.file_id, u.column_name, u.raw,
           CASE WHEN regexp_full_match(trim(u.raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(u.raw) END AS num
    FROM (UNPIVOT return_lines ON COLUMNS(* EXCLUDE (line_id, file_id)) INTO NAME column_name VALUE raw) u
    WHERE u.column_name IN (SELECT column_name FROM contract)
),
profile AS (
    SELECT file_id, column_name,
           bool_or(NOT (trim(raw) = '' OR raw IN ('NA', 'N/A', 'n/a', '#NA', '#N/A', '<NA>', 'NULL', 'null',
                                                 'NaN', '-NaN', 'nan', '-nan', 'None'))) AS has_value,
           bool_or(num IS NOT NULL AND coalesce(TRY_CAST(num AS DECIMAL(38,10)) <> 0, TRUE)) AS has_nonzero
    FROM cells
    GROUP BY file_id, column_name
),
usable AS (
    SELECT p.file_id, p.column_name
    FROM profile p
    JOIN contract k ON k.column_name = p.column_name
    JOIN runs r ON r.file_id = p.file_id
    WHERE list_contains(string_split(lower(r.header_text), ','), p.column_name)
      AND p.has_value AND (k.is_key OR p.has_nonzero)
),
amounts AS (
    SELECT c.line_id, c.column_name, k.position, k.non_negative, c.num,
           TRY_CAST(c.num AS DECIMAL(38,10)) AS d
    FROM cells c
    JOIN contract k ON k.column_name = c.column_name AND NOT k.is_key
    JOIN usable u ON u.file_id = c.file_id AND u.column_name = c.column_name
),
amount_values AS (
    SELECT line_id, column_name, position, non_negative,
           CASE WHEN abs(d) < CAST('100000000000000000000' AS DECIMAL(21,0)) THEN d END AS v,
           num IS NOT NULL AND (d IS NULL OR abs(round(d, 4)) >= CAST('10000000000000000' AS DECIMAL(17,0))) AS overflow,
           CASE WHEN num IS NOT NULL AND d IS NOT NULL
                 AND abs(round(d, 4)) < CAST('10000000000000000' AS DECIMAL(17,0)) THEN round(d, 4) END AS stored
    FROM amounts
),
key_text AS (
    SELECT l.line_id, l.file_id, r.file_rank, r.logid, r.expected_year,
           l.rfc_anon AS rfc_raw, l.ejercicio AS year_raw,
           CASE WHEN regexp_full_match(trim(l.rfc_anon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(l.rfc_anon) AS DECIMAL(38,18)) END AS rfc_n,
           regexp_full_match(coalesce(trim(l.rfc_anon), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS rfc_num,
           CASE WHEN regexp_full_match(trim(l.ejercicio), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(l.ejercicio) AS DECIMAL(38,18)) END AS year_n,
           regexp_full_match(coalesce(trim(l.ejercicio), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS year_num
    FROM return_lines l
    JOIN runs r ON r.file_id = l.file_id
),
keys AS (
    SELECT *,
           rfc_n IS NOT NULL AND rfc_n = trunc(rfc_n)
               AND rfc_n BETWEEN -9223372036854775808 AND 9223372036854775807 AS rfc_ok,
           year_n IS NOT NULL AND year_n = trunc(year_n)
               AND year_n BETWEEN -2147483648 AND 2147483647 AS year_ok
    FROM key_text
),
key_values AS (
    SELECT *,
           CASE WHEN rfc_ok THEN CAST(rfc_n AS BIGINT) END AS rfc,
           CASE WHEN year_ok THEN CAST(year_n AS INTEGER) END AS yr,
           CASE WHEN NOT rfc_num THEN 'missing' WHEN rfc_ok THEN 'ok' ELSE 'not_integer' END AS rfc_state,
           CASE WHEN NOT year_num THEN 'missing' WHEN year_ok THEN 'ok' ELSE 'not_integer' END AS year_state
    FROM keys
),
line_amounts AS (
    SELECT line_id,
           max(v) FILTER (WHERE column_name = 'it_aa') AS it,
           max(v) FILTER (WHERE column_name = 'td_aa') AS td,
           max(v) FILTER (WHERE column_name = 'upaptu_c_aa') AS up,
           max(v) FILTER (WHERE column_name = 'estec_aa') AS p1,
           max(v) FILTER (WHERE column_name = 'escine_aa') AS p2,
           max(v) FILTER (WHERE column_name = 'estea_aa') AS p3,
           max(v) FILTER (WHERE column_name = 'otroes_aa') AS p4,
           max(v) FILTER (WHERE column_name = 'totes_c_aa') AS tot,
           bool_or(overflow) AS overflow
    FROM amount_values
    GROUP BY line_id
),
rule_hits AS (
    SELECT line_id, 1 AS position, 0 AS sub, 'rfc_anon' AS nombrecampo, 'OBLIGATORIO_FALTANTE' AS codigoerror,
           rfc_raw AS val
    FROM key_values WHERE rfc_state = 'missing'
    UNION ALL
    SELECT line_id, 1, 0, 'rfc_anon', 'TIPO_DATO_INESPERADO', trim(rfc_raw) FROM key_values WHERE rfc_state = 'not_integer'
    UNION ALL
    SELECT line_id, 2, 0, 'ejercicio', 'OBLIGATORIO_FALTANTE', year_raw FROM key_values WHERE year_state = 'missing'
    UNION ALL
    SELECT line_id, 2, 0, 'ejercicio', 'TIPO_DATO_INESPERADO', trim(year_raw) FROM key_values WHERE year_state = 'not_integer'
    UNION ALL
    SELECT line_id, 2, 1, 'ejercicio', 'VALOR_INESPERADO', CAST(yr AS VARCHAR)
    FROM key_values WHERE year_ok AND yr <> expected_year
    UNION ALL
    SELECT line_id, position, 0, column_name, 'NEGATIVO_NO_PERMITIDO', CASE WHEN CAST(v AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(v AS VARCHAR), '0'), '.') ELSE CAST(v AS VARCHAR) END
    FROM amount_values WHERE non_negative AND v < 0
    UNION ALL
    SELECT line_id, (SELECT position FROM contract WHERE column_name = 'upaptu_c_aa'), 1,
           'UPAPTU_C_AA_CROSSCHECK', 'INCONSISTENCIA_UPAPTU',
           'IT_AA:' || CASE WHEN CAST(it AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(it AS VARCHAR), '0'), '.') ELSE CAST(it AS VARCHAR) END || ',TD_AA:' || CASE WHEN CAST(td AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(td AS VARCHAR), '0'), '.') ELSE CAST(td AS VARCHAR) END || ',UPAPTU_C_AA:' || CASE WHEN CAST(up AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(up AS VARCHAR), '0'), '.') ELSE CAST(up AS VARCHAR) END
    FROM line_amounts
    WHERE it IS NOT NULL AND td IS NOT NULL AND up IS NOT NULL AND abs(it - td - up) > 0.01
    UNION ALL
    SELECT line_id, (SELECT position FROM contract WHERE column_name = 'totes_c_aa'), 1,
           'TOTES_C_AA_CROSSCHECK', 'INCONSISTENCIA_TOTES',
           'SumaInd:' || CASE WHEN CAST((coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0)) AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST((coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0)) AS VARCHAR), '0'), '.') ELSE CAST((coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0)) AS VARCHAR) END || ',TOTES_C_AA:' || CASE WHEN CAST(tot AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(tot AS VARCHAR), '0'), '.') ELSE CAST(tot AS VARCHAR) END
    FROM line_amounts
    WHERE tot IS NOT NULL AND abs(coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0) - tot) > 0.01
),
rule_errors AS (
    SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY position, sub) AS seq, nombrecampo, codigoerror,
           val AS valorcampoproblematico
    FROM rule_hits
),
lines_checked AS (
    SELECT k.line_id, k.file_id, k.file_rank, k.logid, k.rfc, k.yr, k.rfc_state, k.year_state,
           k.rfc_raw, k.year_raw,
           coalesce(a.overflow, FALSE) AS overflow,
           (SELECT count(*) FROM rule_errors e WHERE e.line_id = k.line_id) AS rule_errors,
           k.rfc_state <> 'ok' OR k.year_state <> 'ok' OR coalesce(a.overflow, FALSE) AS rejected
    FROM key_values k
    LEFT JOIN line_amounts a ON a.line_id = k.line_id
),
first_of_key AS (
    SELECT line_id
    FROM (
        SELECT line_id, rfc, yr, row_number() OVER (PARTITION BY rfc, yr ORDER BY file_rank, line_id) AS rn
        FROM lines_checked
        WHERE NOT rejected
    ) c
    WHERE rn = 1
      AND NOT EXISTS (SELECT 1 FROM stored_returns s WHERE s.rfc_anon = c.rfc AND s.ejercicio = c.yr)
),
outcomes AS (
    SELECT l.*,
           CASE WHEN l.rejected THEN 'rejected'
                WHEN f.line_id IS NULL THEN 'duplicate'
                WHEN l.rule_errors = 0 THEN 'valid'
                ELSE 'invalid' END AS outcome
    FROM lines_checked l
    LEFT JOIN first_of_key f ON f.line_id = l.line_id
),
line_stored AS (
    SELECT line_id,
        CAST(max(stored) FILTER (WHERE column_name = 'it_aa') AS DECIMAL(20,4)) AS it_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'td_aa') AS DECIMAL(20,4)) AS td_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'upaptu_c_aa') AS DECIMAL(20,4)) AS upaptu_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'ptu_aa') AS DECIMAL(20,4)) AS ptu_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'ufe_c_aa') AS DECIMAL(20,4)) AS ufe_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'pfe_c_aa') AS DECIMAL(20,4)) AS pfe_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'pfea_aa') AS DECIMAL(20,4)) AS pfea_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'dafpe_aa') AS DECIMAL(20,4)) AS dafpe_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'rfis_c_aa') AS DECIMAL(20,4)) AS rfis_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'isreje_c_aa') AS DECIMAL(20,4)) AS isreje_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'cfdim_aa') AS DECIMAL(20,4)) AS cfdim_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'rpm_aa') AS DECIMAL(20,4)) AS rpm_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'orisr_aa') AS DECIMAL(20,4)) AS orisr_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'impceje_c_aa') AS DECIMAL(20,4)) AS impceje_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'estec_aa') AS DECIMAL(20,4)) AS estec_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'escine_aa') AS DECIMAL(20,4)) AS escine_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'estea_aa') AS DECIMAL(20,4)) AS estea_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'otroes_aa') AS DECIMAL(20,4)) AS otroes_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'totes_c_aa') AS DECIMAL(20,4)) AS totes_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'ppcon_aa') AS DECIMAL(20,4)) AS ppcon_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'ppef_aa') AS DECIMAL(20,4)) AS ppef_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'imrc_aa') AS DECIMAL(20,4)) AS imrc_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'imape_aa') AS DECIMAL(20,4)) AS imape_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'imad_aa') AS DECIMAL(20,4)) AS imad_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'cfietu_aa') AS DECIMAL(20,4)) AS cfietu_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'imccfc_aa') AS DECIMAL(20,4)) AS imccfc_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'imccfe_aa') AS DECIMAL(20,4)) AS imccfe_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'occ_aa') AS DECIMAL(20,4)) AS occ_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'ocf_aa') AS DECIMAL(20,4)) AS ocf_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'difcar_c_aa') AS DECIMAL(20,4)) AS difcar_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'diffav_c_aa') AS DECIMAL(20,4)) AS diffav_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'imide_aa') AS DECIMAL(20,4)) AS imide_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'impsun_aa') AS DECIMAL(20,4)) AS impsun_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'isrcareje_c_aa') AS DECIMAL(20,4)) AS isrcareje_c_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'isrpeimpac_aa') AS DECIMAL(20,4)) AS isrpeimpac_aa,
        CAST(max(stored) FILTER (WHERE column_name = 'isrfaveje_c_aa') AS DECIMAL(20,4)) AS isrfaveje_c_aa
    FROM amount_values
    GROUP BY line_id
),
added_declarations AS (
    SELECT (SELECT coalesce(max(id_declaracion), 0) FROM stored_returns)
               + row_number() OVER (ORDER BY o.file_rank, o.line_id) AS id_declaracion,
           o.line_id, o.file_id, o.logid, o.rfc AS rfc_anon, o.yr AS ejercicio,
           CASE WHEN o.outcome = 'valid' THEN 'Valido' ELSE 'Invalido' END AS estadovalidacion
    FROM outcomes o
    WHERE o.outcome IN ('valid', 'invalid')
),
logged AS (
    SELECT o.line_id, o.file_id, o.file_rank, o.logid, o.rfc, o.yr, e.seq, e.nombrecampo, e.codigoerror
    FROM rule_errors e JOIN outcomes o ON o.line_id = e.line_id
    UNION ALL
    SELECT line_id, file_id, file_rank, logid, rfc, yr, rule_errors + 1,
           CASE WHEN rule_errors = 0 THEN 'GENERAL_INSERT' ELSE 'GENERAL_INSERT_INVALID' END,
           CASE WHEN rule_errors = 0 THEN 'ERROR_INSERCION_BD' ELSE 'ERROR_INSERCION_BD_INVALIDO' END
    FROM outcomes WHERE outcome = 'rejected'
),
added_errors AS (
    SELECT (SELECT coalesce(max(errorid), 0) FROM stored_errors)
               + row_number() OVER (ORDER BY g.file_rank, g.line_id, g.seq) AS errorid,
           g.line_id, g.logid AS logid_fk, g.rfc AS rfc_anon_ref, g.yr AS ejercicio_ref,
           g.nombrecampo, g.codigoerror, d.id_declaracion AS id_declaracion_fk
    FROM logged g
    LEFT JOIN added_declarations d
           ON d.file_id = g.file_id AND d.rfc_anon = g.rfc AND d.ejercicio = g.yr
          AND d.estadovalidacion = 'Invalido' AND g.line_id <= d.line_id
),
run_counts AS (
    SELECT r.file_id, r.logid,
           count(o.line_id) AS lines,
           count(o.line_id) FILTER (WHERE o.outcome = 'valid') AS valid,
           count(o.line_id) FILTER (WHERE o.outcome = 'invalid') AS invalid,
           count(o.line_id) FILTER (WHERE o.outcome = 'duplicate') AS duplicate,
           count(o.line_id) FILTER (WHERE o.outcome = 'rejected') AS rejected
    FROM runs r LEFT JOIN outcomes o ON o.file_id = r.file_id
    GROUP BY r.file_id, r.logid
),
closed_runs AS (
    SELECT r.file_id, r.logid, r.source_file AS nombrearchivo,
           CASE WHEN c.lines - c.valid > 0 THEN 'CompletadoConErrores' ELSE 'Completado' END AS estadogeneral,
           c.lines AS totalregistrosarchivo, c.lines AS registrosprocesados,
           c.valid AS registrosvalidoscargados, c.lines - c.valid AS registrosinvalidos
    FROM runs r JOIN run_counts c ON c.file_id = r.file_id
),
store_declarations AS (
    SELECT id_declaracion, rfc_anon, ejercicio, it_aa, td_aa, upaptu_c_aa, ptu_aa, ufe_c_aa, pfe_c_aa, pfea_aa, dafpe_aa, rfis_c_aa, isreje_c_aa, cfdim_aa, rpm_aa, orisr_aa, impceje_c_aa, estec_aa, escine_aa, estea_aa, otroes_aa, totes_c_aa, ppcon_aa, ppef_aa, imrc_aa, imape_aa, imad_aa, cfietu_aa, imccfc_aa, imccfe_aa, occ_aa, ocf_aa, difcar_c_aa, diffav_c_aa, imide_aa, impsun_aa, isrcareje_c_aa, isrpeimpac_aa, isrfaveje_c_aa, estadovalidacion FROM stored_returns
    UNION ALL
    SELECT d.id_declaracion, d.rfc_anon, d.ejercicio, s.it_aa, s.td_aa, s.upaptu_c_aa, s.ptu_aa, s.ufe_c_aa, s.pfe_c_aa, s.pfea_aa, s.dafpe_aa, s.rfis_c_aa, s.isreje_c_aa, s.cfdim_aa, s.rpm_aa, s.orisr_aa, s.impceje_c_aa, s.estec_aa, s.escine_aa, s.estea_aa, s.otroes_aa, s.totes_c_aa, s.ppcon_aa, s.ppef_aa, s.imrc_aa, s.imape_aa, s.imad_aa, s.cfietu_aa, s.imccfc_aa, s.imccfe_aa, s.occ_aa, s.ocf_aa, s.difcar_c_aa, s.diffav_c_aa, s.imide_aa, s.impsun_aa, s.isrcareje_c_aa, s.isrpeimpac_aa, s.isrfaveje_c_aa, d.estadovalidacion
    FROM added_declarations d JOIN line_stored s ON s.line_id = d.line_id
    UNION ALL
    SELECT d.id_declaracion, d.rfc_anon, d.ejercicio, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, d.estadovalidacion
    FROM added_declarations d WHERE d.line_id NOT IN (SELECT line_id FROM line_stored)
),
store_errors AS (
    SELECT errorid, id_declaracion_fk, logid_fk, codigoerror FROM stored_errors
    UNION ALL
    SELECT errorid, id_declaracion_fk, logid_fk, codigoerror FROM added_errors
),
store_log AS (
    SELECT logid, nombrearchivo, estadogeneral, totalregistrosarchivo, registrosprocesados,
           registrosvalidoscargados, registrosinvalidos FROM load_log
    UNION ALL
    SELECT logid, nombrearchivo, estadogeneral, totalregistrosarchivo, registrosprocesados,
           registrosvalidoscargados, registrosinvalidos FROM closed_runs
)
