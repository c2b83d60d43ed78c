SELECT * FROM (
  SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY revenue DESC, app_id ASC NULLS LAST)::INTEGER AS rank,
         app_id, impressions, clicks, revenue
  FROM segment_summary
) WHERE rank <= 10
