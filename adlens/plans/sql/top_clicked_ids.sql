, top AS (
  SELECT row_number() OVER (ORDER BY clicks DESC, impression_id ASC)::INTEGER AS rank, impression_id, clicks::BIGINT AS clicks, revenue
  FROM clicks_per_impression
), seen AS (
  SELECT id, count(*)::BIGINT AS segments
  FROM (SELECT DISTINCT id, app_id, country_code FROM clean_impressions WHERE id IS NOT NULL) GROUP BY id
)
SELECT t.rank, t.impression_id, t.clicks, t.revenue, s.id IS NOT NULL AS matched, coalesce(s.segments, 0)::BIGINT AS segments
FROM top t LEFT JOIN seen s ON t.impression_id = s.id WHERE t.rank <= 100
