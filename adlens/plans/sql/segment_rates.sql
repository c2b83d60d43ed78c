SELECT *, clicks / impressions AS ctr, revenue / impressions AS revenue_per_impression,
       CASE WHEN clicks <> 0 THEN revenue / clicks END AS revenue_per_click
FROM segment_summary
