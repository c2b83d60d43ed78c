, money AS (
  SELECT p.advertiser_id, sum(p.impressions)::BIGINT AS impressions, coalesce(sum(c.clicks), 0)::BIGINT AS clicks,
         coalesce(sum(c.revenue), 0.0)::DOUBLE AS revenue
  FROM (SELECT advertiser_id, id, count(*) AS impressions FROM clean_impressions GROUP BY ALL) p
  LEFT JOIN clicks_per_impression c ON p.id = c.impression_id
  GROUP BY p.advertiser_id
), reach AS (
  SELECT advertiser_id, count(*)::BIGINT AS segments
  FROM (SELECT DISTINCT advertiser_id, app_id, country_code FROM clean_impressions) GROUP BY advertiser_id
)
SELECT m.*, r.segments FROM money m JOIN reach r ON m.advertiser_id IS NOT DISTINCT FROM r.advertiser_id
