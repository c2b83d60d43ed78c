, ids AS (
  SELECT DISTINCT id FROM clean_impressions WHERE id IS NOT NULL
), plain_ids AS (
  SELECT translate(regexp_replace(id, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
         min(id) AS id FROM ids GROUP BY ALL HAVING count(*) = 1
), bare AS (
  SELECT *, regexp_replace(regexp_replace(revenue, '^\s+|\s+$', '', 'g'), '^\$', '') AS text,
         translate(regexp_replace(impression_id, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM judged_clicks WHERE clean_id IS NOT NULL
), pointed AS (
  SELECT *, CASE WHEN regexp_full_match(text, '[^,.]*,[^,.]*') THEN replace(text, ',', '.') ELSE text END AS number FROM bare
), repaired AS (
  SELECT coalesce(i.id, p.id) AS impression_id,
         coalesce(clean_revenue, CASE WHEN regexp_full_match(number, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                                       AND isfinite(TRY_CAST(trim(number) AS DOUBLE)) THEN TRY_CAST(trim(number) AS DOUBLE) END) AS revenue,
         b.impression_id AS raw_impression_id, b.revenue AS raw_revenue, source_file, record_no, landed_at
  FROM pointed b LEFT JOIN ids i ON b.impression_id = i.id LEFT JOIN plain_ids p ON b.plain = p.plain
  WHERE i.id IS NULL OR clean_revenue IS NULL
)
SELECT * FROM repaired WHERE impression_id IS NOT NULL AND revenue IS NOT NULL
