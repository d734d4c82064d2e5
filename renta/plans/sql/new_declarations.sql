SELECT d.id_declaracion, d.line_id, d.rfc_anon, d.ejercicio, s.it_aa, s.td_aa, s.upaptu_c_aa, s.ptu_aa, s.ufe_c_aa, s.pfe_c_aa, s.pfea_aa, s.dafpe_aa, s.rfis_c_aa, s.isreje_c_aa, s.cfdim_aa, s.rpm_aa, s.orisr_aa, s.impceje_c_aa, s.estec_aa, s.escine_aa, s.estea_aa, s.otroes_aa, s.totes_c_aa, s.ppcon_aa, s.ppef_aa, s.imrc_aa, s.imape_aa, s.imad_aa, s.cfietu_aa, s.imccfc_aa, s.imccfe_aa, s.occ_aa, s.ocf_aa, s.difcar_c_aa, s.diffav_c_aa, s.imide_aa, s.impsun_aa, s.isrcareje_c_aa, s.isrpeimpac_aa, s.isrfaveje_c_aa, d.estadovalidacion FROM added_declarations d LEFT JOIN line_stored s ON s.line_id = d.line_id
