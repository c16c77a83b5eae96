SELECT ticker, year_month, monthly_return FROM months
