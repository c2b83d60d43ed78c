, days AS (
  SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM (SELECT landed_at FROM impression_log UNION ALL SELECT landed_at FROM click_log)
), pairs AS (
  SELECT k.d, i.app_id, i.country_code, i.id, count(*) AS impressions
  FROM clean_impressions i JOIN days k ON CAST(i.landed_at AT TIME ZONE 'UTC' AS DATE) <= k.d
  GROUP BY ALL
), per_id AS (
  SELECT k.d, c.impression_id, count(*) AS clicks, sum(c.revenue) AS revenue
  FROM clean_clicks c JOIN days k ON CAST(c.landed_at AT TIME ZONE 'UTC' AS DATE) <= k.d
  GROUP BY ALL
), daily AS (
  SELECT p.d, p.app_id, p.country_code, sum(p.impressions)::BIGINT AS impressions,
         coalesce(sum(c.clicks), 0)::BIGINT AS clicks, coalesce(sum(c.revenue), 0.0)::DOUBLE AS revenue
  FROM pairs p LEFT JOIN per_id c ON p.d = c.d AND p.id = c.impression_id
  GROUP BY ALL
), changes AS (
  SELECT *, lag(impressions) OVER w AS prev_impressions, lag(clicks) OVER w AS prev_clicks,
         row_number() OVER (PARTITION BY app_id, country_code ORDER BY d DESC) AS latest
  FROM daily WINDOW w AS (PARTITION BY app_id, country_code ORDER BY d)
), updated AS (
  SELECT app_id, country_code, max(d) AS updated_day FROM changes
  WHERE prev_impressions IS NULL OR impressions <> prev_impressions OR clicks <> prev_clicks
  GROUP BY ALL
)
SELECT c.app_id, c.country_code, c.impressions, c.clicks, c.revenue, u.updated_day
FROM changes c JOIN updated u
  ON c.app_id IS NOT DISTINCT FROM u.app_id AND c.country_code IS NOT DISTINCT FROM u.country_code
WHERE c.latest = 1
