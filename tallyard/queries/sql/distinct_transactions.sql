SELECT DISTINCT * EXCLUDE (tran_id) FROM tran_feed
