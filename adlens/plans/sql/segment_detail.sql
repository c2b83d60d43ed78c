SELECT i.id, i.app_id, i.country_code, i.advertiser_id, i.source_file, i.record_no, c.impression_id, c.revenue
FROM clean_impressions i LEFT JOIN clean_clicks c ON i.id = c.impression_id
WHERE i.app_id IS NOT DISTINCT FROM 17 AND i.country_code IS NOT DISTINCT FROM 'US'
