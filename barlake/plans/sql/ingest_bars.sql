SELECT bar_interval, ticker, snapshot, row_pos, date, open, high, low, close, volume, ingested_at
FROM downloaded_bars
