, per_path AS (
  SELECT path, min(kind) AS kind, min(landed_at) AS first_landed_at, count(*)::BIGINT AS deliveries,
         TRY_CAST(NULLIF(regexp_extract(path, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS folder_day
  FROM feed_files GROUP BY path
)
SELECT path AS data_source, kind, folder_day, first_landed_at, deliveries,
       floor((epoch_us(first_landed_at) - epoch_us(CAST(folder_day AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3600000000.0)::BIGINT
         AS delay_hours
FROM per_path
