SELECT contribuyente_key, rfc_anon FROM dim_taxpayer_rows
