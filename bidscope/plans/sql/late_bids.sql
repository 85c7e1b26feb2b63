SELECT * FROM builder_bids WHERE slot IS NOT NULL AND slot <= (SELECT max(slot) FROM best_bids)
