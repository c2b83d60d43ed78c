SELECT impression_id, clicks::BIGINT AS clicks, revenue FROM clicks_per_impression
WHERE impression_id NOT IN (SELECT id FROM clean_impressions WHERE id IS NOT NULL)
