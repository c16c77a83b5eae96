SELECT ticker, year_month, open, close, high, low FROM months
