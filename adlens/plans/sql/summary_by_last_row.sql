, units AS (
  SELECT id, arg_max_null(app_id, (landed_at, source_file, record_no)) AS app_id,
         arg_max_null(country_code, (landed_at, source_file, record_no)) AS country_code, count(*) AS impressions
  FROM clean_impressions GROUP BY id
)
SELECT u.app_id, u.country_code, sum(u.impressions)::BIGINT AS impressions,
       coalesce(sum(c.clicks), 0)::BIGINT AS clicks, coalesce(sum(c.revenue), 0.0)::DOUBLE AS revenue
FROM units u LEFT JOIN clicks_per_impression c ON u.id = c.impression_id
GROUP BY u.app_id, u.country_code
