SELECT * FROM months ORDER BY year_month DESC, ticker LIMIT 6
