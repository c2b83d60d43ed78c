, first_seen AS (SELECT id, min(landed_at) AS first_at FROM clean_impressions WHERE id IS NOT NULL GROUP BY id)
SELECT c.impression_id, c.source_file, c.record_no, c.landed_at, f.first_at AS first_impression_at,
       floor((epoch_us(f.first_at) - epoch_us(c.landed_at)) / 1000000.0)::BIGINT AS early_seconds
FROM clean_clicks c JOIN first_seen f ON c.impression_id = f.id WHERE c.landed_at < f.first_at
