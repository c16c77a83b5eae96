SELECT ticker, date, open, high, low, close, volume, ingested_at, daily_return, ma_7, ma_30, ma_90
FROM daily
WHERE listed
