, cutoffs AS (
  SELECT unnest(['2026-03-08 00:00:00+00', '2026-03-15 00:00:00+00',
                 '2026-03-22 00:00:00+00', '2026-03-29 00:00:00+00'])::TIMESTAMPTZ AS as_of
), ci AS (
  SELECT k.as_of, i.* FROM clean_impressions i JOIN cutoffs k ON i.landed_at < k.as_of
), cpi AS (
  SELECT k.as_of, c.impression_id, sum(c.revenue) AS revenue
  FROM clean_clicks c JOIN cutoffs k ON c.landed_at < k.as_of GROUP BY ALL
), rates AS (
  SELECT p.as_of, p.app_id, p.country_code, p.advertiser_id, sum(c.revenue) / sum(p.impressions) AS rate
  FROM (SELECT as_of, app_id, country_code, advertiser_id, id, count(*) AS impressions FROM ci GROUP BY ALL) p
  LEFT JOIN cpi c ON p.as_of = c.as_of AND p.id = c.impression_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, app_id, country_code
                               ORDER BY rate DESC NULLS LAST, advertiser_id ASC NULLS LAST) AS rank
  FROM rates
)
SELECT as_of, app_id, country_code,
       coalesce(list(advertiser_id ORDER BY rank) FILTER (WHERE advertiser_id IS NOT NULL AND rank <= 5), [])::INTEGER[]
         AS recommended_advertiser_ids
FROM ranked GROUP BY ALL
