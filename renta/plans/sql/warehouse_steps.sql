-- Rebuilding the warehouse from the declarations and errors named wh_declarations
-- and wh_errors: DuckDB SQL, used to test the Spark rebuild.
dim_time_rows AS (
    SELECT row_number() OVER (ORDER BY ejercicio) AS tiempo_key, ejercicio
    FROM (SELECT DISTINCT ejercicio FROM wh_declarations WHERE ejercicio IS NOT NULL)
),
dim_taxpayer_rows AS (
    SELECT row_number() OVER (ORDER BY rfc_anon) AS contribuyente_key, rfc_anon
    FROM (SELECT DISTINCT rfc_anon FROM wh_declarations WHERE rfc_anon IS NOT NULL)
),
quality_rows AS (
    SELECT * FROM (VALUES (1, 'Valido', 'NINGUNO'), (2, 'Invalido', 'INCONSISTENCIA_UPAPTU'),
                          (3, 'Invalido', 'INCONSISTENCIA_TOTES'), (4, 'Invalido', 'OTRO'))
           AS q(calidad_key, estado_validacion, codigo_error_principal)
),
lowest_error AS (
    SELECT id_declaracion_fk AS id_declaracion, min(errorid) AS first_errorid
    FROM wh_errors WHERE id_declaracion_fk IS NOT NULL
    GROUP BY id_declaracion_fk
),
classified AS (
    SELECT d.*, l.first_errorid,
           coalesce(e.codigoerror, CASE WHEN d.estadovalidacion = 'Valido' THEN 'NINGUNO' ELSE 'OTRO' END)
               AS codigo_error_principal
    FROM wh_declarations d
    LEFT JOIN lowest_error l ON l.id_declaracion = d.id_declaracion
    LEFT JOIN wh_errors e ON e.errorid = l.first_errorid
),
quality_keyed AS (
    SELECT c.*, q.calidad_key
    FROM classified c
    LEFT JOIN quality_rows q
           ON q.estado_validacion = c.estadovalidacion AND q.codigo_error_principal = c.codigo_error_principal
),
fact_rows AS (
    SELECT row_number() OVER (ORDER BY c.id_declaracion) AS declaracion_key,
           t.contribuyente_key, y.tiempo_key, c.calidad_key, c.it_aa, c.td_aa, c.upaptu_c_aa, c.ptu_aa, c.ufe_c_aa, c.pfe_c_aa, c.pfea_aa, c.dafpe_aa, c.rfis_c_aa, c.isreje_c_aa, c.cfdim_aa, c.rpm_aa, c.orisr_aa, c.impceje_c_aa, c.estec_aa, c.escine_aa, c.estea_aa, c.otroes_aa, c.totes_c_aa, c.ppcon_aa, c.ppef_aa, c.imrc_aa, c.imape_aa, c.imad_aa, c.cfietu_aa, c.imccfc_aa, c.imccfe_aa, c.occ_aa, c.ocf_aa, c.difcar_c_aa, c.diffav_c_aa, c.imide_aa, c.impsun_aa, c.isrcareje_c_aa, c.isrpeimpac_aa, c.isrfaveje_c_aa
    FROM quality_keyed c
    JOIN dim_taxpayer_rows t ON t.rfc_anon = c.rfc_anon
    JOIN dim_time_rows y ON y.ejercicio = c.ejercicio
    WHERE c.calidad_key IS NOT NULL
),
fact_other_rows AS (
    SELECT row_number() OVER (ORDER BY c.id_declaracion) AS declaracion_key,
           t.contribuyente_key, y.tiempo_key, coalesce(c.calidad_key, 4) AS calidad_key, c.it_aa, c.td_aa, c.upaptu_c_aa, c.ptu_aa, c.ufe_c_aa, c.pfe_c_aa, c.pfea_aa, c.dafpe_aa, c.rfis_c_aa, c.isreje_c_aa, c.cfdim_aa, c.rpm_aa, c.orisr_aa, c.impceje_c_aa, c.estec_aa, c.escine_aa, c.estea_aa, c.otroes_aa, c.totes_c_aa, c.ppcon_aa, c.ppef_aa, c.imrc_aa, c.imape_aa, c.imad_aa, c.cfietu_aa, c.imccfc_aa, c.imccfe_aa, c.occ_aa, c.ocf_aa, c.difcar_c_aa, c.diffav_c_aa, c.imide_aa, c.impsun_aa, c.isrcareje_c_aa, c.isrpeimpac_aa, c.isrfaveje_c_aa
    FROM quality_keyed c
    JOIN dim_taxpayer_rows t ON t.rfc_anon = c.rfc_anon
    JOIN dim_time_rows y ON y.ejercicio = c.ejercicio
)
