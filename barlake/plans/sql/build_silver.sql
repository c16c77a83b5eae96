SELECT ticker, date, open, high, low, close, volume, ingested_at, daily_return
FROM daily
WHERE listed
