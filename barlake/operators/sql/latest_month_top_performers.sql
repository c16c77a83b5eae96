SELECT ticker, year_month, monthly_return
FROM ranked
WHERE place <= 3 AND year_month = (SELECT max(year_month) FROM months)
