SELECT impression_id, revenue, source_file, record_no, landed_at,
       CASE WHEN clean_id IS NULL THEN 'invalid_impression_id' ELSE 'invalid_revenue' END AS reason
FROM judged_clicks WHERE clean_id IS NULL OR clean_revenue IS NULL
