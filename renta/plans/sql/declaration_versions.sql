, entries AS (
    SELECT rfc_anon, ejercicio, 0 AS part, id_declaracion AS rank, NULL::BIGINT AS line_id, estadovalidacion,
           [it_aa, td_aa, upaptu_c_aa, ptu_aa, ufe_c_aa, pfe_c_aa, pfea_aa, dafpe_aa, rfis_c_aa, isreje_c_aa, cfdim_aa, rpm_aa, orisr_aa, impceje_c_aa, estec_aa, escine_aa, estea_aa, otroes_aa, totes_c_aa, ppcon_aa, ppef_aa, imrc_aa, imape_aa, imad_aa, cfietu_aa, imccfc_aa, imccfe_aa, occ_aa, ocf_aa, difcar_c_aa, diffav_c_aa, imide_aa, impsun_aa, isrcareje_c_aa, isrpeimpac_aa, isrfaveje_c_aa] AS amounts
    FROM stored_returns
    UNION ALL
    SELECT o.rfc, o.yr, 1, o.file_rank, o.line_id, CASE WHEN o.rule_errors = 0 THEN 'Valido' ELSE 'Invalido' END,
           [s.it_aa, s.td_aa, s.upaptu_c_aa, s.ptu_aa, s.ufe_c_aa, s.pfe_c_aa, s.pfea_aa, s.dafpe_aa, s.rfis_c_aa, s.isreje_c_aa, s.cfdim_aa, s.rpm_aa, s.orisr_aa, s.impceje_c_aa, s.estec_aa, s.escine_aa, s.estea_aa, s.otroes_aa, s.totes_c_aa, s.ppcon_aa, s.ppef_aa, s.imrc_aa, s.imape_aa, s.imad_aa, s.cfietu_aa, s.imccfc_aa, s.imccfe_aa, s.occ_aa, s.ocf_aa, s.difcar_c_aa, s.diffav_c_aa, s.imide_aa, s.impsun_aa, s.isrcareje_c_aa, s.isrpeimpac_aa, s.isrfaveje_c_aa]
    FROM outcomes o LEFT JOIN line_stored s ON s.line_id = o.line_id WHERE o.outcome <> 'rejected'
),
compared AS (
    SELECT *, lag(amounts) OVER (PARTITION BY rfc_anon, ejercicio ORDER BY part, rank, line_id) AS previous FROM entries
),
versions AS (
    SELECT *, CASE WHEN previous IS NOT NULL
                   THEN len(list_filter(range(1, 37), lambda i: amounts[i] IS DISTINCT FROM previous[i])) END AS n_changed
    FROM compared
)
SELECT rfc_anon, ejercicio, row_number() OVER (PARTITION BY rfc_anon, ejercicio ORDER BY part, rank, line_id) AS version, line_id,
       estadovalidacion, n_changed,
       row_number() OVER (PARTITION BY rfc_anon, ejercicio ORDER BY part DESC, rank DESC, line_id DESC) = 1 AS is_current,
       amounts[1] AS it_aa, amounts[2] AS td_aa, amounts[3] AS upaptu_c_aa, amounts[4] AS ptu_aa, amounts[5] AS ufe_c_aa, amounts[6] AS pfe_c_aa, amounts[7] AS pfea_aa, amounts[8] AS dafpe_aa, amounts[9] AS rfis_c_aa, amounts[10] AS isreje_c_aa, amounts[11] AS cfdim_aa, amounts[12] AS rpm_aa, amounts[13] AS orisr_aa, amounts[14] AS impceje_c_aa, amounts[15] AS estec_aa, amounts[16] AS escine_aa, amounts[17] AS estea_aa, amounts[18] AS otroes_aa, amounts[19] AS totes_c_aa, amounts[20] AS ppcon_aa, amounts[21] AS ppef_aa, amounts[22] AS imrc_aa, amounts[23] AS imape_aa, amounts[24] AS imad_aa, amounts[25] AS cfietu_aa, amounts[26] AS imccfc_aa, amounts[27] AS imccfe_aa, amounts[28] AS occ_aa, amounts[29] AS ocf_aa, amounts[30] AS difcar_c_aa, amounts[31] AS diffav_c_aa, amounts[32] AS imide_aa, amounts[33] AS impsun_aa, amounts[34] AS isrcareje_c_aa, amounts[35] AS isrpeimpac_aa, amounts[36] AS isrfaveje_c_aa
FROM versions WHERE n_changed IS NULL OR n_changed > 0
