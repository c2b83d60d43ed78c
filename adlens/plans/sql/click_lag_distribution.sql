, first_seen AS (SELECT id, min(landed_at) AS first_at FROM clean_impressions WHERE id IS NOT NULL GROUP BY id)
SELECT floor((epoch_us(c.landed_at) - epoch_us(f.first_at)) / 3600000000.0)::BIGINT AS lag_hours, count(*)::BIGINT AS clicks
FROM clean_clicks c JOIN first_seen f ON c.impression_id = f.id GROUP BY 1
