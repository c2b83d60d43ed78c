, profile AS (
  SELECT 'id' AS field, id AS v, FALSE AS numeric FROM impression_log
  UNION ALL SELECT 'app_id', app_id, TRUE FROM impression_log
  UNION ALL SELECT 'advertiser_id', advertiser_id, TRUE FROM impression_log
  UNION ALL SELECT 'country_code', country_code, FALSE FROM impression_log
), judged AS (
  SELECT field,
         CASE WHEN v IS NULL THEN 'missing'
              WHEN upper(v) IN ('', 'NULL', 'NA') THEN 'marker'
              WHEN numeric AND NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'invalid'
              ELSE 'valid' END AS state
  FROM profile
)
SELECT field, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE state = 'missing')::BIGINT AS missing,
       count(*) FILTER (WHERE state = 'marker')::BIGINT AS marker,
       count(*) FILTER (WHERE state = 'invalid')::BIGINT AS invalid,
       count(*) FILTER (WHERE state = 'valid')::BIGINT AS valid
FROM judged GROUP BY field
