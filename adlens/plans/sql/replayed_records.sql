SELECT source_file, record_no, count(*)::BIGINT AS rows, count(DISTINCT landed_at)::BIGINT AS deliveries
FROM impression_log GROUP BY source_file, record_no HAVING count(*) > 1
