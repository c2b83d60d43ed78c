, conflicts AS (
  SELECT id FROM (SELECT DISTINCT id, app_id, country_code FROM clean_impressions WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) > 1
), facts AS (
  SELECT p.country_code, p.advertiser_id, sum(p.n) AS impressions, coalesce(sum(c.revenue), 0) AS revenue
  FROM (SELECT country_code, advertiser_id, id, count(*) AS n FROM clean_impressions
        WHERE id IS NULL OR id NOT IN (SELECT id FROM conflicts) GROUP BY ALL) p
  LEFT JOIN clicks_per_impression c ON p.id = c.impression_id
  GROUP BY ALL
), scored AS (
  SELECT country_code, advertiser_id,
         (revenue + 100 * (sum(revenue) OVER w / sum(impressions) OVER w)) / (impressions + 100) AS score
  FROM facts WINDOW w AS (PARTITION BY country_code)
), candidates AS (
  SELECT s.app_id, s.country_code, f.advertiser_id, f.score
  FROM (SELECT DISTINCT app_id, country_code FROM clean_impressions) s
  JOIN scored f ON s.country_code IS NOT DISTINCT FROM f.country_code AND f.advertiser_id IS NOT NULL
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT app_id, country_code, advertiser_id FROM clean_impressions) i
    WHERE i.app_id IS NOT DISTINCT FROM s.app_id AND i.country_code IS NOT DISTINCT FROM s.country_code
      AND i.advertiser_id = f.advertiser_id)
), ranked AS (
  SELECT app_id, country_code, advertiser_id, score,
         row_number() OVER (PARTITION BY app_id, country_code ORDER BY score DESC, advertiser_id)::INTEGER AS rank
  FROM candidates
)
SELECT app_id, country_code, rank, advertiser_id, score FROM ranked WHERE rank <= 5
