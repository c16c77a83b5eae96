SELECT max(year_month) AS year_month FROM months
