SELECT ticker, date, close, daily_return FROM daily WHERE listed
