SELECT DISTINCT * FROM change_feed
