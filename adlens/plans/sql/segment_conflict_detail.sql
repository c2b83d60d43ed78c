, conflicts AS (
  SELECT id FROM (SELECT DISTINCT id, app_id, country_code FROM clean_impressions WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) > 1
)
SELECT i.id, app_id, country_code, count(*)::BIGINT AS rows, count(DISTINCT advertiser_id)::BIGINT AS advertisers,
       min(landed_at) AS first_landed_at
FROM clean_impressions i JOIN conflicts c ON i.id = c.id
GROUP BY i.id, app_id, country_code
