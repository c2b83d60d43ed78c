SELECT id, count(DISTINCT coalesce(CAST(advertiser_id AS VARCHAR), '<null>'))::BIGINT AS advertisers, count(*)::BIGINT AS rows
FROM clean_impressions WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT coalesce(CAST(advertiser_id AS VARCHAR), '<null>')) > 1
