SELECT ticker, date, daily_return * 100 AS return_percent FROM daily WHERE listed AND bar_no > 1
