SELECT id, count(*)::BIGINT AS segments
FROM (SELECT DISTINCT id, app_id, country_code FROM clean_impressions WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) > 1
