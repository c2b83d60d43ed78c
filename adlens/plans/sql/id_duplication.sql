SELECT app_id, country_code, count(DISTINCT id)::BIGINT AS distinct_ids, count(*)::BIGINT AS rows
FROM clean_impressions GROUP BY ALL
