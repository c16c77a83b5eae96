SELECT ticker, year_month, avg_daily_return, volatility FROM months
