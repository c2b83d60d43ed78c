SELECT id, count(*)::BIGINT AS apps
FROM (SELECT DISTINCT id, app_id FROM clean_impressions WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) > 1
