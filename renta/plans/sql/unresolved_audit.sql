SELECT count(*) AS declarations, 0::BIGINT AS null_taxpayer_key, 0::BIGINT AS null_time_key,
       count(*) FILTER (WHERE calidad_key IS NULL) AS null_quality_key,
       count(*) FILTER (WHERE calidad_key IS NULL) AS dropped,
       count(*) FILTER (WHERE calidad_key IS NOT NULL) AS facts
FROM quality_keyed
