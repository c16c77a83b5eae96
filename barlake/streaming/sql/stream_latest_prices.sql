SELECT ticker, date, close, daily_return, ma_7, ma_30, ma_90
FROM intraday
QUALIFY date = max(date) OVER (PARTITION BY ticker)
