SELECT ticker, year_month, trading_days FROM months
