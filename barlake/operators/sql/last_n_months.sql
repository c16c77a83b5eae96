SELECT * FROM months QUALIFY dense_rank() OVER (ORDER BY year_month DESC) <= 12
