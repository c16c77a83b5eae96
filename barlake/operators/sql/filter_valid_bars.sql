SELECT ticker, date, open, high, low, close, volume, ingested_at, snapshot, row_pos FROM daily
