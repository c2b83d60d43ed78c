, latest_impressions AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.source_file, i.record_no) AS copy
  FROM clean_impressions i JOIN (SELECT source_file, max(landed_at) AS landed_at FROM impression_log GROUP BY ALL) l
    ON i.source_file = l.source_file AND i.landed_at = l.landed_at
), latest_clicks AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.source_file, c.record_no) AS copy
  FROM clean_clicks c JOIN (SELECT source_file, max(landed_at) AS landed_at FROM click_log GROUP BY ALL) l
    ON c.source_file = l.source_file AND c.landed_at = l.landed_at
), last_rows AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC, record_no DESC) AS place
  FROM latest_impressions WHERE copy = 1 AND id IS NOT NULL
), conflicts AS (
  SELECT id FROM (SELECT DISTINCT id, app_id, country_code FROM last_rows) GROUP BY id HAVING count(*) > 1
), judged AS (
  SELECT c.revenue, r.advertiser_id, r.app_id, r.country_code,
         CASE WHEN r.id IS NULL THEN 'no_impression' WHEN k.id IS NOT NULL THEN 'conflict'
              WHEN r.advertiser_id IS NULL THEN 'no_advertiser' ELSE 'billed' END AS status
  FROM latest_clicks c LEFT JOIN last_rows r ON c.impression_id = r.id AND r.place = 1 LEFT JOIN conflicts k ON r.id = k.id
  WHERE c.copy = 1
), shown AS (
  SELECT status, revenue, CASE WHEN status IN ('billed', 'no_advertiser') THEN advertiser_id END AS advertiser_id,
         CASE WHEN status IN ('billed', 'no_advertiser') THEN app_id END AS app_id,
         CASE WHEN status IN ('billed', 'no_advertiser') THEN country_code END AS country_code
  FROM judged
)
SELECT status, advertiser_id, app_id, country_code, count(*)::BIGINT AS clicks, sum(revenue)::DOUBLE AS amount
FROM shown GROUP BY ALL
