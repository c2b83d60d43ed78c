SELECT app_id, country_code, rank, advertiser_id, impressions, revenue, rate FROM ranked_advertisers WHERE rank <= 5
