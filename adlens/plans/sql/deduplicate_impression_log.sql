, latest AS (
  SELECT *, max(landed_at) OVER (PARTITION BY source_file) AS latest_at FROM impression_log
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS copy FROM latest WHERE landed_at = latest_at
)
SELECT id, app_id, advertiser_id, country_code, source_file, record_no, landed_at FROM kept WHERE copy = 1
