SELECT app_id, country_code, id, count(*)::BIGINT AS impressions FROM clean_impressions GROUP BY ALL
