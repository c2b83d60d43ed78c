, advertisers AS (
  SELECT app_id, country_code, count(DISTINCT advertiser_id)::BIGINT AS advertisers FROM clean_impressions GROUP BY ALL
)
SELECT s.app_id, s.country_code, s.impressions, a.advertisers
FROM segment_summary s JOIN advertisers a
  ON s.app_id IS NOT DISTINCT FROM a.app_id AND s.country_code IS NOT DISTINCT FROM a.country_code
WHERE s.clicks = 0
