SELECT app_id, country_code,
       coalesce(list(advertiser_id ORDER BY rank) FILTER (WHERE advertiser_id IS NOT NULL AND rank <= 5), [])::INTEGER[]
         AS recommended_advertiser_ids
FROM ranked_advertisers GROUP BY app_id, country_code
