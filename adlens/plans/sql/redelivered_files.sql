SELECT path AS data_source, min(kind) AS kind, count(*)::BIGINT AS deliveries, count(DISTINCT body)::BIGINT AS distinct_bodies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM feed_files GROUP BY path HAVING count(*) > 1
