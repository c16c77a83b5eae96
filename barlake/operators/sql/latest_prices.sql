SELECT ticker, date, close, ma_7, ma_30, daily_return
FROM daily
WHERE listed
ORDER BY date DESC, ticker
LIMIT 5
