SELECT year_month, place::INT AS place, ticker, monthly_return, trading_days
FROM ranked
WHERE place <= 3
