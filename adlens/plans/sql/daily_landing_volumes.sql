SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, 'impressions' AS kind, count(*)::BIGINT AS rows,
       count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS accepted
FROM impression_log GROUP BY 1
UNION ALL
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE), 'clicks', count(*)::BIGINT, count(DISTINCT source_file)::BIGINT,
       count(*) FILTER (WHERE clean_id IS NOT NULL AND clean_revenue IS NOT NULL)::BIGINT
FROM judged_clicks GROUP BY 1
