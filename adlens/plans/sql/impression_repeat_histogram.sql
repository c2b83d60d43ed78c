SELECT rows_per_id, count(*)::BIGINT AS ids
FROM (SELECT id, count(*)::BIGINT AS rows_per_id FROM clean_impressions WHERE id IS NOT NULL GROUP BY id)
GROUP BY rows_per_id
