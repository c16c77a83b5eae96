WITH placed AS (
    SELECT ticker, year_month, monthly_return,
           1 + 5 * (row_number() OVER (field ORDER BY monthly_return, ticker) - 1)
               // count(*) OVER field AS quintile
    FROM all_months
    WHERE source = 'daily' AND open > 0
    WINDOW field AS (PARTITION BY year_month)
)
SELECT p.year_month, p.quintile::INT AS quintile, count(*) AS tickers,
       avg(p.monthly_return) AS mean_return, count(n.ticker) AS followed,
       avg(n.monthly_return) AS next_mean_return
FROM placed p
LEFT JOIN placed n ON n.ticker = p.ticker
      AND n.year_month = strftime(strptime(p.year_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m')
GROUP BY ALL
