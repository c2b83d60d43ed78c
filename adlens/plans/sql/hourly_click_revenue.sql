, seg_ids AS (SELECT DISTINCT app_id, country_code, id FROM clean_impressions WHERE id IS NOT NULL)
SELECT date_trunc('hour', c.landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, s.app_id, s.country_code,
       count(*)::BIGINT AS clicks, sum(c.revenue)::DOUBLE AS revenue
FROM clean_clicks c JOIN seg_ids s ON c.impression_id = s.id
GROUP BY ALL
