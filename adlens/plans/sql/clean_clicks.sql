SELECT * FROM clean_clicks
