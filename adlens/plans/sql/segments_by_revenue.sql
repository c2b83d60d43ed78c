, unfilled AS (
  SELECT p.app_id, p.country_code, sum(p.impressions)::BIGINT AS impressions,
         sum(c.clicks)::BIGINT AS clicks, sum(c.revenue)::DOUBLE AS revenue
  FROM (SELECT app_id, country_code, id, count(*) AS impressions FROM clean_impressions GROUP BY ALL) p
  LEFT JOIN clicks_per_impression c ON p.id = c.impression_id
  GROUP BY p.app_id, p.country_code
), numbered AS (
  SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, app_id ASC NULLS LAST, country_code ASC NULLS LAST)::INTEGER AS position, *
  FROM unfilled
)
SELECT * FROM numbered WHERE position <= 1000
