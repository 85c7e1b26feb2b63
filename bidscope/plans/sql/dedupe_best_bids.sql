SELECT DISTINCT slot, builder_pubkey, highest_value, url FROM best_bids
