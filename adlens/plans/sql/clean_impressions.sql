SELECT * FROM clean_impressions
