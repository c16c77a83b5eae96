SELECT * EXCLUDE (source) FROM raw SEMI JOIN watchlist USING (ticker) WHERE source = 'daily'
