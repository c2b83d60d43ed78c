SELECT country_code, count(*)::BIGINT AS rows FROM impression_log
WHERE country_code IS NOT NULL AND upper(country_code) NOT IN ('', 'NULL', 'NA')
  AND NOT regexp_full_match(country_code, '[A-Z]{2}')
GROUP BY country_code
