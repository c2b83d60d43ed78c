SELECT CASE grouping(app_id, country_code) WHEN 0 THEN 'segment' WHEN 1 THEN 'app' WHEN 2 THEN 'country' ELSE 'total' END AS level,
       app_id, country_code, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(revenue)::DOUBLE AS revenue
FROM segment_summary GROUP BY CUBE (app_id, country_code)
