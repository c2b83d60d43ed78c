SELECT * FROM advertiser_rates
