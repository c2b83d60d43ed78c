SELECT impression_id, clicks::BIGINT AS clicks, revenue FROM clicks_per_impression
