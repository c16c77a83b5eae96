SELECT ticker, date, year_month FROM intraday
