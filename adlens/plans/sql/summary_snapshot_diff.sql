, days AS (
  SELECT unnest([DATE '2026-03-14', DATE '2026-03-21']) AS d
), daily AS (
  SELECT p.d, p.app_id, p.country_code, sum(p.n) AS impressions, coalesce(sum(c.clicks), 0) AS clicks, coalesce(sum(c.revenue), 0.0) AS revenue
  FROM (SELECT d, app_id, country_code, id, count(*) AS n FROM clean_impressions
        JOIN days ON CAST(landed_at AT TIME ZONE 'UTC' AS DATE) <= d GROUP BY ALL) p
  LEFT JOIN (SELECT d, impression_id, count(*) AS clicks, sum(revenue) AS revenue FROM clean_clicks
             JOIN days ON CAST(landed_at AT TIME ZONE 'UTC' AS DATE) <= d GROUP BY ALL) c ON p.d = c.d AND p.id = c.impression_id
  GROUP BY ALL
)
SELECT a.app_id, a.country_code, coalesce(b.impressions, 0)::BIGINT AS impressions_before, a.impressions::BIGINT AS impressions_after,
       coalesce(b.clicks, 0)::BIGINT AS clicks_before, a.clicks::BIGINT AS clicks_after,
       coalesce(b.revenue, 0.0)::DOUBLE AS revenue_before, a.revenue::DOUBLE AS revenue_after
FROM (FROM daily WHERE d = DATE '2026-03-21') a
LEFT JOIN (FROM daily WHERE d = DATE '2026-03-14') b
  ON a.app_id IS NOT DISTINCT FROM b.app_id AND a.country_code IS NOT DISTINCT FROM b.country_code
WHERE a.impressions <> coalesce(b.impressions, 0) OR a.clicks <> coalesce(b.clicks, 0)
