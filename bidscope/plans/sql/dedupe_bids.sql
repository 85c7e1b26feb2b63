SELECT *, count(*) AS n_copies FROM builder_bids GROUP BY ALL
