, firsts AS (
  SELECT id, app_id, country_code, min(landed_at) AS first_seen FROM clean_impressions WHERE id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT id, first_seen, row_number() OVER (PARTITION BY id ORDER BY first_seen) AS n,
         count(*) OVER (PARTITION BY id) AS segments
  FROM firsts
)
SELECT id, segments::BIGINT AS segments, first_seen AS detected_at FROM ranked WHERE n = 2
