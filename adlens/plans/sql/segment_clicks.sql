SELECT * FROM clean_clicks
WHERE impression_id IN (SELECT id FROM clean_impressions
                        WHERE app_id IS NOT DISTINCT FROM 17 AND country_code IS NOT DISTINCT FROM 'US' AND id IS NOT NULL)
