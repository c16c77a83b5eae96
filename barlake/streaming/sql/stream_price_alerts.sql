SELECT ticker, date, close, previous_close, daily_return AS bar_return
FROM intraday
WHERE abs(daily_return) >= 0.02
