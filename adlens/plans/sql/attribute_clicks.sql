SELECT p.app_id, p.country_code, p.id, p.impressions, c.clicks::BIGINT AS clicks, c.revenue
FROM (SELECT app_id, country_code, id, count(*)::BIGINT AS impressions FROM clean_impressions GROUP BY ALL) p
LEFT JOIN clicks_per_impression c ON p.id = c.impression_id
