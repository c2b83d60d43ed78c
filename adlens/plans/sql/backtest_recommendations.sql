, cutoffs AS (
  SELECT unnest(['2026-03-08 00:00:00+00', '2026-03-15 00:00:00+00', '2026-03-22 00:00:00+00'])::TIMESTAMPTZ AS as_of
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
), conflicts AS (
  SELECT id FROM (SELECT DISTINCT id, app_id, country_code FROM clean_impressions WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) > 1
), week_rates AS (
  SELECT p.as_of, p.app_id, p.country_code, p.advertiser_id, sum(p.n) AS impressions, coalesce(sum(c.revenue), 0) AS revenue
  FROM (SELECT k.as_of, app_id, country_code, advertiser_id, id, count(*) AS n
        FROM clean_impressions i JOIN cutoffs k ON i.landed_at >= k.as_of AND i.landed_at < k.as_of + INTERVAL 168 HOURS
        WHERE id IS NULL OR id NOT IN (SELECT id FROM conflicts) GROUP BY ALL) p
  LEFT JOIN (SELECT k.as_of, impression_id, sum(revenue) AS revenue
             FROM clean_clicks c JOIN cutoffs k ON c.landed_at >= k.as_of AND c.landed_at < k.as_of + INTERVAL 168 HOURS
             GROUP BY ALL) c ON p.as_of = c.as_of AND p.id = c.impression_id
  GROUP BY ALL
), judged AS (
  SELECT w.*, r.advertiser_id IS NOT NULL AS recommended
  FROM week_rates w LEFT JOIN ranked r
    ON r.rank <= 5 AND w.as_of = r.as_of AND w.app_id IS NOT DISTINCT FROM r.app_id
   AND w.country_code IS NOT DISTINCT FROM r.country_code AND w.advertiser_id = r.advertiser_id
), per_kind AS (
  SELECT as_of, app_id, country_code, recommended, count(*) AS combinations, sum(impressions) AS impressions, sum(revenue) AS revenue
  FROM judged GROUP BY ALL
), both_kinds AS (
  SELECT *, count(*) OVER (PARTITION BY as_of, app_id, country_code) AS kinds FROM per_kind
)
SELECT as_of, recommended, count(*)::BIGINT AS segments, sum(combinations)::BIGINT AS combinations,
       sum(impressions)::BIGINT AS impressions, sum(revenue)::DOUBLE AS revenue, sum(revenue) / sum(impressions) AS rate
FROM both_kinds WHERE kinds = 2 GROUP BY as_of, recommended
