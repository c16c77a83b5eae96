SELECT ticker, year_month, monthly_return,
       max(daily_return) AS best_return, min(daily_return) AS worst_return, tickers_ranked
FROM (SELECT *, count(*) OVER (PARTITION BY year_month) AS tickers_ranked FROM ranked)
JOIN daily USING (ticker, year_month)
WHERE place <= 3
GROUP BY ALL
