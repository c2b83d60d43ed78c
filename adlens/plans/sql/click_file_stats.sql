SELECT source_file, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE clean_id IS NOT NULL AND clean_revenue IS NOT NULL)::BIGINT AS success_rows,
       count(*) FILTER (WHERE clean_id IS NULL OR clean_revenue IS NULL)::BIGINT AS rejected_rows,
       min(landed_at) AS first_landed_at
FROM judged_clicks GROUP BY source_file
