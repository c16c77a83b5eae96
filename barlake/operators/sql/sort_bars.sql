SELECT ticker, date, close, bar_no AS position FROM intraday
