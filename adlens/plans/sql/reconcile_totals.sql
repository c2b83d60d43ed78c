, known AS (SELECT DISTINCT id FROM clean_impressions WHERE id IS NOT NULL),
matched AS (SELECT c.revenue, k.id IS NOT NULL AS is_matched FROM clean_clicks c LEFT JOIN known k ON c.impression_id = k.id)
SELECT (SELECT count(*) FROM impression_log)::BIGINT AS impression_rows,
       (SELECT sum(impressions) FROM segment_summary)::BIGINT AS summary_impressions,
       (SELECT count(*) FROM matched)::BIGINT AS accepted_clicks,
       (SELECT count(*) FILTER (WHERE is_matched) FROM matched)::BIGINT AS matched_clicks,
       (SELECT count(*) FILTER (WHERE NOT is_matched) FROM matched)::BIGINT AS orphan_clicks,
       (SELECT coalesce(sum(clicks), 0) FROM segment_summary)::BIGINT AS summary_clicks,
       (SELECT coalesce(sum(revenue), 0.0) FROM matched)::DOUBLE AS accepted_revenue,
       (SELECT coalesce(sum(revenue) FILTER (WHERE is_matched), 0.0) FROM matched)::DOUBLE AS matched_revenue,
       (SELECT coalesce(sum(revenue) FILTER (WHERE NOT is_matched), 0.0) FROM matched)::DOUBLE AS orphan_revenue,
       (SELECT coalesce(sum(revenue), 0.0) FROM segment_summary)::DOUBLE AS summary_revenue
