SELECT app_id, country_code, count(DISTINCT advertiser_id)::BIGINT AS distinct_advertisers, count(*)::BIGINT AS rows
FROM clean_impressions GROUP BY ALL
