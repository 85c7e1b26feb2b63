SELECT DISTINCT * FROM builder_bids
