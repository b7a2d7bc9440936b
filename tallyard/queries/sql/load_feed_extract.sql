SELECT * FROM tran_feed
