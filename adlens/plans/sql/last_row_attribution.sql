SELECT id, arg_max_null(app_id, (landed_at, source_file, record_no)) AS app_id,
       arg_max_null(country_code, (landed_at, source_file, record_no)) AS country_code, count(*)::BIGINT AS impressions
FROM clean_impressions GROUP BY id
