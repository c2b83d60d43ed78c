SELECT app_id, coalesce(country_code, '-') AS country_code, impressions, clicks, revenue FROM segment_summary
