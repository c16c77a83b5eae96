SELECT ticker, year_month, avg_volume, total_volume FROM months
