SELECT clicks::BIGINT AS clicks, count(*)::BIGINT AS ids, sum(revenue) AS revenue FROM clicks_per_impression GROUP BY clicks
