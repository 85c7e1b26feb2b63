SELECT * FROM builder_bids
