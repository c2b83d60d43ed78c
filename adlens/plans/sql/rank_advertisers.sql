SELECT app_id, country_code, advertiser_id, rate, rank FROM ranked_advertisers
