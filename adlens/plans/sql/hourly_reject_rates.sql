SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE clean_id IS NULL)::BIGINT AS invalid_id,
       count(*) FILTER (WHERE clean_id IS NOT NULL AND clean_revenue IS NULL)::BIGINT AS invalid_revenue,
       (count(*) FILTER (WHERE clean_id IS NULL OR clean_revenue IS NULL)) / count(*) AS reject_share
FROM judged_clicks GROUP BY 1
